-- Quarterly distinct sessions and their distinct orders.
with s as (select distinct * from website_sessions),
     o as (select distinct * from shop_orders)
select cast(year(s.created_at) as integer) as yr,
       cast(quarter(s.created_at) as integer) as qtr,
       count(distinct s.website_session_id) as sessions,
       count(distinct o.order_id) as orders
from s left join o on s.website_session_id = o.website_session_id
group by 1, 2
