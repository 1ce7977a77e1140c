with s as (
    select distinct website_session_id, year(created_at) as yr, month(created_at) as mo from website_sessions
), o as (
    select distinct order_id, website_session_id, price_usd from shop_orders
), months as (
    select yr, mo, count(distinct website_session_id) as sessions, count(order_id) as orders, sum(price_usd) as revenue
    from s left join o using (website_session_id)
    group by yr, mo
), own as (
    select i.product_id, s.yr, s.mo, count(distinct i.order_id) as product_orders, sum(i.price_usd) as product_revenue
    from (select distinct order_item_id, order_id, product_id, price_usd from order_items) i
    join o on o.order_id = i.order_id
    join s on s.website_session_id = o.website_session_id
    group by all
)
select p.product_id, p.product_name, m.yr, m.mo,
       (m.yr - year(p.created_at)) * 12 + m.mo - month(p.created_at) as months_from_launch,
       m.sessions, m.orders, m.revenue, m.orders / m.sessions as conv_rate,
       coalesce(own.product_orders, 0) as product_orders, own.product_revenue
from (select distinct * from products) p
cross join months m
left join own on own.product_id = p.product_id and own.yr = m.yr and own.mo = m.mo
