with v as (select distinct website_pageview_id, website_session_id, created_at, pageview_url from website_pageviews),
gaps as (
  select *, lag(created_at) over (partition by website_session_id order by created_at, website_pageview_id) as before from v),
visits as (
  select *, sum(case when before is null or created_at - before > interval 30 minute then 1 else 0 end)
            over (partition by website_session_id order by created_at, website_pageview_id rows unbounded preceding) as visit_no
  from gaps)
select website_session_id, visit_no::int as visit_no, min(created_at) as started_at, max(created_at) as ended_at,
       count(*) as pageviews,
       first(pageview_url order by created_at, website_pageview_id) as entry_page,
       last(pageview_url order by created_at, website_pageview_id) as exit_page
from visits group by 1, 2
