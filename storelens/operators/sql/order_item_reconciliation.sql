-- Orders whose header disagrees with their items.
with o as (select distinct * from shop_orders),
     i as (select distinct * from order_items),
     per_order as (
       select o.order_id,
              any_value(o.price_usd) as price_usd,
              sum(i.price_usd) as item_total,
              count(case when i.is_primary_item = 1 then 1 end) as primary_items,
              coalesce(bool_or(i.is_primary_item = 1 and i.product_id = o.primary_product_id), false) as primary_match
       from o left join i on i.order_id = o.order_id
       group by 1)
select order_id, price_usd, item_total, primary_items, primary_match
from per_order
where item_total is distinct from price_usd or primary_items <> 1 or not primary_match
