-- Lifetime items, orders, revenue and margin per product sold, with its name.
with i as (select distinct * from order_items)
select i.product_id,
       any_value(p.product_name) as product_name,
       count(*) as items,
       count(distinct i.order_id) as orders,
       sum(i.price_usd) as revenue,
       sum(i.price_usd - i.cogs_usd) as margin,
       count(case when i.is_primary_item = 1 then 1 end) as primary_items
from i left join (select distinct product_id, product_name from products) p on p.product_id = i.product_id
group by 1
