-- Per year and product, distinct orders holding it, as primary item and as add-on.
with i as (select distinct * from order_items)
select cast(year(created_at) as integer) as yr,
       product_id,
       count(distinct order_id) as orders,
       count(distinct case when is_primary_item = 1 then order_id end) as as_primary,
       count(distinct case when is_primary_item = 0 then order_id end) as as_addon
from i
group by 1, 2
