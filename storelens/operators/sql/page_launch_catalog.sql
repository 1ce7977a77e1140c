-- First and last sighting and volume of every page path.
with v as (select distinct * from website_pageviews where pageview_url is not null),
     agg as (
       select pageview_url,
              min(website_pageview_id) as first_pageview_id,
              max(website_pageview_id) as last_pageview_id,
              count(distinct website_pageview_id) as views,
              count(distinct website_session_id) as sessions
       from v group by 1)
select a.pageview_url, a.first_pageview_id, a.last_pageview_id,
       f.created_at as first_seen_at, l.created_at as last_seen_at, a.views, a.sessions
from agg a
join v f on f.website_pageview_id = a.first_pageview_id
join v l on l.website_pageview_id = a.last_pageview_id
