with o as (select distinct order_id, website_session_id, created_at from shop_orders),
v as (select distinct website_pageview_id, website_session_id, created_at, pageview_url from website_pageviews),
ranked as (
  select o.order_id, v.website_pageview_id, v.pageview_url, v.created_at as seen_at,
         row_number() over (partition by o.order_id order by v.created_at desc, v.website_pageview_id desc) as place
  from o join v on v.website_session_id = o.website_session_id and v.created_at <= o.created_at)
select o.order_id, o.website_session_id, o.created_at as ordered_at, r.website_pageview_id as last_pageview_id,
       r.pageview_url as last_page, datesub('second', r.seen_at, o.created_at) as seconds_since_view
from o left join ranked r on r.order_id = o.order_id and r.place = 1
