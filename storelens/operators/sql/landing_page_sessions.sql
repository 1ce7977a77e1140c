-- Monthly sessions per landing page over all traffic.
with v as (select distinct * from website_pageviews),
     s as (select distinct * from website_sessions),
     firsts as (select website_session_id, min(website_pageview_id) as first_id from v group by 1),
     landed as (
       select s.website_session_id, s.created_at, v.pageview_url as landing_page
       from s join firsts f on f.website_session_id = s.website_session_id
       join v on v.website_pageview_id = f.first_id)
select cast(year(created_at) as integer) as yr,
       cast(month(created_at) as integer) as mo,
       landing_page,
       count(distinct website_session_id) as sessions
from landed
group by 1, 2, 3
