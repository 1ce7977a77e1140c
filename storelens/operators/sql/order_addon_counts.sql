-- Add-on items and their revenue for every order, zeros kept.
with o as (select distinct order_id from shop_orders),
     a as (select distinct * from order_items where is_primary_item = 0)
select o.order_id, count(a.order_item_id) as addon_items, sum(a.price_usd) as addon_revenue
from o left join a on o.order_id = a.order_id
group by 1
