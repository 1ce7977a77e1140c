-- Distinct pages the landing-test cohort viewed.
with cohort as (
       select distinct v.*
       from website_pageviews v
       join website_sessions s on s.website_session_id = v.website_session_id
       where v.website_pageview_id >= (select min(website_pageview_id) from website_pageviews where pageview_url = '/lander-1')
         and s.created_at < timestamp '2012-07-28 00:00:00'
         and s.utm_source = 'gsearch' and s.utm_campaign = 'nonbrand')
select distinct pageview_url from cohort
