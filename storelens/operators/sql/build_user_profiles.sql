with visits as (
    select distinct u.user_id, s.*
    from website_sessions s join session_users u using (website_session_id)
    where u.user_id is not null
), ranked as (
    select *, row_number() over (partition by user_id order by created_at, website_session_id) as visit from visits
), paid as (
    select website_session_id, count(*) as orders, sum(price_usd) as revenue
    from (select distinct order_id, website_session_id, price_usd from shop_orders)
    group by website_session_id
)
select user_id,
       max(website_session_id) filter (visit = 1) as first_session_id,
       min(created_at) as first_seen_at,
       max(created_at) filter (visit = 2) as second_seen_at,
       max(created_at) as last_seen_at,
       max(case when utm_source in ('gsearch', 'bsearch') then utm_source
                when utm_source is null and http_referer is not null then 'organic_search'
                when utm_source is null then 'direct_type' end) filter (visit = 1) as first_channel,
       count(*) as sessions,
       coalesce(sum(orders), 0) as orders,
       sum(revenue) as revenue
from ranked left join paid using (website_session_id)
group by user_id
