-- Data-quality violations in the four shop tables.
with s as (select distinct * from website_sessions),
     v as (select distinct * from website_pageviews),
     o as (select distinct * from shop_orders),
     i as (select distinct * from order_items),
     canon as (
       select *, regexp_replace(split_part(pageview_url, '?', 1), '^\s+|\s+$', '', 'g') as trimmed from v)
select 'website_sessions' as table_name, 'repeated_rows' as check_name,
       (select count(*) from website_sessions) - (select count(*) from s) as violations
union all select 'website_sessions', 'noncanonical_text', (select count(*) from s where
       (utm_source is not null and utm_source <> lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')))
    or (utm_campaign is not null and utm_campaign <> lower(regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g')))
    or (device_type is not null and device_type <> lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g'))))
union all select 'website_sessions', 'missing_device', (select count(*) from s where device_type is null)
union all select 'website_pageviews', 'repeated_rows', (select count(*) from website_pageviews) - (select count(*) from v)
union all select 'website_pageviews', 'missing_url', (select count(*) from v where pageview_url is null)
union all select 'website_pageviews', 'noncanonical_url', (select count(*) from canon where pageview_url is not null and pageview_url <>
       lower(case when rtrim(trimmed, '/') = '' and trimmed like '/%' then '/' else rtrim(trimmed, '/') end))
union all select 'website_pageviews', 'orphan', (select count(*) from v where website_session_id not in (select website_session_id from website_sessions where website_session_id is not null))
union all select 'shop_orders', 'repeated_rows', (select count(*) from shop_orders) - (select count(*) from o)
union all select 'shop_orders', 'missing_price', (select count(*) from o where price_usd is null)
union all select 'shop_orders', 'orphan', (select count(*) from o where website_session_id not in (select website_session_id from website_sessions where website_session_id is not null))
union all select 'order_items', 'repeated_rows', (select count(*) from order_items) - (select count(*) from i)
union all select 'order_items', 'missing_cost', (select count(*) from i where cogs_usd is null)
union all select 'order_items', 'orphan', (select count(*) from i where order_id not in (select order_id from shop_orders where order_id is not null))
