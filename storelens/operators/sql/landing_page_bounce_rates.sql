-- Monthly sessions, bounced sessions (one distinct view) and bounce rate per landing page.
with v as (select distinct * from website_pageviews),
     s as (select distinct * from website_sessions),
     per_session as (
       select website_session_id, min(website_pageview_id) as first_id, count(*) as views
       from v group by 1),
     landed as (
       select s.website_session_id, s.created_at, v.pageview_url as landing_page, p.views
       from s join per_session p on p.website_session_id = s.website_session_id
       join v on v.website_pageview_id = p.first_id)
select cast(year(created_at) as integer) as yr,
       cast(month(created_at) as integer) as mo,
       landing_page,
       count(distinct website_session_id) as sessions,
       count(distinct case when views = 1 then website_session_id end) as bounced_sessions,
       count(distinct case when views = 1 then website_session_id end)::double
         / count(distinct website_session_id) as bounce_rate
from landed
group by 1, 2, 3
