with fitting as (
    select distinct r.order_item_refund_id, r.created_at, r.order_item_id, r.order_id, r.refund_amount_usd, i.price_usd
    from order_item_refunds r
    join order_items i on i.order_item_id = r.order_item_id and i.order_id = r.order_id
    where r.refund_amount_usd > 0
)
select order_item_refund_id, created_at, order_item_id, order_id, refund_amount_usd
from fitting
qualify sum(refund_amount_usd) over (partition by order_item_id) <= price_usd
