with s as (
  select distinct website_session_id, device_type,
         case when utm_source in ('gsearch', 'bsearch') then utm_source
              when utm_source is null and http_referer is not null then 'organic_search'
              when utm_source is null then 'direct_type' end as channel
  from website_sessions),
o as (select distinct order_id, website_session_id from shop_orders),
i as (select distinct order_item_id, order_id, product_id, price_usd from order_items)
select channel, device_type, product_id, grouping(channel) as channel_total, grouping(device_type) as device_total,
       grouping(product_id) as product_total, count(distinct order_id) as orders, sum(price_usd) as revenue
from i join o using (order_id) join s using (website_session_id)
group by cube (channel, device_type, product_id)
having count(*) > 0
