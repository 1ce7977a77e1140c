with s as (
  select distinct website_session_id, created_at, user_id,
         case when utm_source in ('gsearch', 'bsearch') then utm_source
              when utm_source is null and http_referer is not null then 'organic_search'
              when utm_source is null then 'direct_type' else '-' end as channel
  from website_sessions left join (select distinct * from session_users) using (website_session_id)),
o as (select distinct order_id, website_session_id, created_at, coalesce(price_usd, 0) as price from shop_orders),
used as (
  select order_id, price, s.channel from o join s using (website_session_id)
  union
  select order_id, price, b.channel from o join s a using (website_session_id)
  join s b on b.user_id = a.user_id and b.created_at <= o.created_at),
parts as (select *, count(*) over (partition by order_id) as n from used)
select nullif(channel, '-') as channel, sum(1.0::double / n) as credited_orders, sum(price::double / n) as credited_revenue
from parts group by channel
