-- Billing-page views in the most recent month.
with recent as (
       select count(distinct website_pageview_id) as billing_sessions
       from website_pageviews
       where pageview_url in ('/billing', '/billing-2')
         and created_at between timestamp '2012-10-27 00:00:00' and timestamp '2012-11-27 00:00:00')
select * from recent
