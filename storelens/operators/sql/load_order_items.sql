-- Clean order items: one row per item with money and a valid flag, rejects left out.
with d as (select distinct * from order_items where order_item_id is not null),
     conflict as (select order_item_id from d group by 1 having count(*) > 1)
select * from d
where order_id is not null and created_at is not null and product_id is not null
  and price_usd is not null and cogs_usd is not null and is_primary_item in (0, 1)
  and order_item_id not in (select order_item_id from conflict)
