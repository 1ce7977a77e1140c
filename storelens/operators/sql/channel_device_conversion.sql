select year(s.created_at) as yr, month(s.created_at) as mo, s.utm_source || '_nonbrand' as channel, s.device_type,
       count(distinct s.website_session_id) as sessions,
       count(distinct o.order_id) as orders,
       count(distinct o.order_id) / count(distinct s.website_session_id) as conv_rate
from website_sessions s left join shop_orders o using (website_session_id)
where s.utm_campaign = 'nonbrand' and s.utm_source in ('gsearch', 'bsearch') and s.device_type in ('desktop', 'mobile')
group by all
