-- Sessions with two or more distinct orders.
with o as (select distinct * from shop_orders)
select website_session_id,
       count(distinct order_id) as orders,
       min(created_at) as first_order_at,
       max(created_at) as last_order_at,
       sum(price_usd) as revenue
from o
group by 1
having count(distinct order_id) >= 2
