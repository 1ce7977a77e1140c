-- Monthly sessions, orders and conversion per overlapping channel, in long form.
with s as (select distinct * from website_sessions),
     o as (select distinct * from shop_orders),
     labelled as (
       select website_session_id, created_at, 'gsearch_nonbrand' as channel from s where utm_source = 'gsearch' and utm_campaign = 'nonbrand'
       union all select website_session_id, created_at, 'bsearch_nonbrand' from s where utm_source = 'bsearch' and utm_campaign = 'nonbrand'
       union all select website_session_id, created_at, 'brand_search' from s where utm_campaign = 'brand'
       union all select website_session_id, created_at, 'organic_search' from s where utm_source is null and http_referer is not null
       union all select website_session_id, created_at, 'direct_type' from s where utm_source is null and http_referer is null)
select cast(year(l.created_at) as integer) as yr,
       cast(month(l.created_at) as integer) as mo,
       l.channel,
       count(distinct l.website_session_id) as sessions,
       count(distinct o.order_id) as orders,
       count(distinct o.order_id)::double / nullif(count(distinct l.website_session_id), 0)::double as conv_rate
from labelled l left join o on l.website_session_id = o.website_session_id
group by 1, 2, 3
