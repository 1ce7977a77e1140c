with s as (select distinct website_session_id, created_at, utm_source, utm_campaign, http_referer from website_sessions),
labelled as (
  select *, 'gsearch_nonbrand' as channel from s where utm_source = 'gsearch' and utm_campaign = 'nonbrand'
  union all select *, 'bsearch_nonbrand' from s where utm_source = 'bsearch' and utm_campaign = 'nonbrand'
  union all select *, 'brand_search' from s where utm_campaign = 'brand'
  union all select *, 'organic_search' from s where utm_source is null and http_referer is not null
  union all select *, 'direct_type' from s where utm_source is null and http_referer is null),
o as (select distinct order_id, website_session_id from shop_orders),
i as (select distinct order_item_id, order_id, price_usd, cogs_usd from order_items),
r as (select distinct order_item_refund_id, order_item_id, refund_amount_usd from order_item_refunds),
sold as (
  select website_session_id, price_usd, price_usd - cogs_usd as margin,
         (select sum(refund_amount_usd) from r where r.order_item_id = i.order_item_id) as refunds
  from i join o using (order_id)),
sums as (
  select year(l.created_at) as yr, quarter(l.created_at) as qtr, channel, count(distinct l.website_session_id) as sessions,
         coalesce(sum(price_usd), 0) as revenue, coalesce(sum(margin), 0) as margin, coalesce(sum(refunds), 0) as refunds
  from labelled l left join sold using (website_session_id) group by 1, 2, 3)
select yr, qtr, channel, sessions, revenue, margin, refunds, margin - refunds as profit,
       (margin - refunds)::double / sessions as profit_per_session
from sums
