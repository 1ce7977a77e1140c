-- How often each page is followed by each next page within a session.
with v as (select distinct * from website_pageviews),
     nxt as (
       select pageview_url as from_url,
              lead(pageview_url) over (partition by website_session_id order by website_pageview_id) as to_url,
              lead(website_pageview_id) over (partition by website_session_id order by website_pageview_id) as next_id
       from v)
select from_url, to_url, count(*) as transitions
from nxt
where next_id is not null
group by 1, 2
