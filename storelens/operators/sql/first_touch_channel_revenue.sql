with visits as (
    select distinct s.website_session_id, s.created_at, u.user_id,
           case when utm_source in ('gsearch', 'bsearch') then utm_source
                when utm_source is null and http_referer is not null then 'organic_search'
                when utm_source is null then 'direct_type' end as channel
    from website_sessions s left join session_users u using (website_session_id)
), touched as (
    select *, case when user_id is null then channel
                   else first_value(channel) over (partition by user_id order by created_at, website_session_id) end as first_channel
    from visits
), credits as (
    select distinct o.order_id, o.price_usd, t.channel as last_channel, t.first_channel
    from shop_orders o join touched t using (website_session_id)
), both_touches as (
    select first_channel as channel, 1 as f, price_usd as fr, 0 as l, null as lr from credits
    union all select last_channel, 0, null, 1, price_usd from credits
)
select channel, sum(f) as first_touch_orders, sum(fr) as first_touch_revenue,
       sum(l) as last_touch_orders, sum(lr) as last_touch_revenue
from both_touches
group by channel
