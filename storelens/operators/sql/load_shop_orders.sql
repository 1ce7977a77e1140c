-- Clean orders: one row per order with a price, rejects left out.
with d as (select distinct * from shop_orders where order_id is not null),
     conflict as (select order_id from d group by 1 having count(*) > 1)
select * from d
where website_session_id is not null and created_at is not null and primary_product_id is not null
  and price_usd is not null and order_id not in (select order_id from conflict)
