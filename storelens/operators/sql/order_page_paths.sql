with cut as (
    select distinct website_session_id, website_pageview_id,
           regexp_replace(split_part(pageview_url, '?', 1), '^\s+|\s+$', '', 'g') as url
    from website_pageviews
    where pageview_url is not null and website_session_id in (select website_session_id from shop_orders)
), pages as (
    select website_session_id, website_pageview_id,
           lower(case when url like '/%' and rtrim(url, '/') = '' then '/' else rtrim(url, '/') end) as page
    from cut
), changes as (
    select * from pages
    qualify page is distinct from lag(page) over (partition by website_session_id order by website_pageview_id)
), paths as (
    select website_session_id, string_agg(page, ' > ' order by website_pageview_id) as path
    from changes group by website_session_id
), paid as (
    select distinct order_id, website_session_id, price_usd from shop_orders
)
select path, count(distinct website_session_id) as sessions, count(*) as orders, sum(price_usd) as revenue
from paths join paid using (website_session_id)
group by path
