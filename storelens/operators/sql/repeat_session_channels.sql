with visits as (
    select distinct u.user_id, s.*
    from website_sessions s join session_users u using (website_session_id)
    where u.user_id is not null
), ranked as (
    select *, (row_number() over (partition by user_id order by created_at, website_session_id) > 1)::int as is_repeat_session
    from visits
), labelled as (
    select *, 'gsearch_nonbrand' as channel from ranked where utm_source = 'gsearch' and utm_campaign = 'nonbrand'
    union all select *, 'bsearch_nonbrand' from ranked where utm_source = 'bsearch' and utm_campaign = 'nonbrand'
    union all select *, 'brand_search' from ranked where utm_campaign = 'brand'
    union all select *, 'organic_search' from ranked where utm_source is null and http_referer is not null
    union all select *, 'direct_type' from ranked where utm_source is null and http_referer is null
), paid as (
    select distinct order_id, website_session_id, price_usd from shop_orders
)
select year(created_at) as yr, quarter(created_at) as qtr, channel, is_repeat_session,
       count(distinct website_session_id) as sessions,
       count(distinct order_id) as orders,
       count(distinct order_id) / count(distinct website_session_id) as conv_rate,
       sum(price_usd)::double / count(distinct website_session_id) as revenue_per_session
from labelled left join paid using (website_session_id)
group by all
