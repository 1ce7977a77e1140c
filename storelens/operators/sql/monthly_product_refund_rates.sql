with i as (
    select distinct order_item_id, created_at, product_id from order_items
), r as (
    select distinct order_item_refund_id, order_item_id, refund_amount_usd from order_item_refunds
)
select year(i.created_at) as yr, month(i.created_at) as mo, i.product_id,
       count(distinct i.order_item_id) as items_sold,
       count(distinct r.order_item_id) as refunded_items,
       count(distinct r.order_item_id) / count(distinct i.order_item_id) as refund_rate,
       sum(r.refund_amount_usd) as refunded_usd
from i left join r on r.order_item_id = i.order_item_id
group by all
