-- Each order after the fourth product became primary, with each add-on product or none.
with o as (select distinct order_id, primary_product_id, created_at from shop_orders
           where created_at > timestamp '2014-12-05 00:00:00'),
     a as (select distinct * from order_items where is_primary_item = 0)
select o.order_id, o.primary_product_id, o.created_at, a.product_id as cross_sell_product_id
from o left join a on o.order_id = a.order_id
