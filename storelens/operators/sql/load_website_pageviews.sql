-- Clean pageviews: one row per id with a canonical page path, rejects left out.
with d as (select distinct * from website_pageviews where website_pageview_id is not null),
     conflict as (select website_pageview_id from d group by 1 having count(*) > 1),
     ok as (select *, regexp_replace(split_part(pageview_url, '?', 1), '^\s+|\s+$', '', 'g') as trimmed
            from d
            where website_session_id is not null and created_at is not null
              and website_pageview_id not in (select website_pageview_id from conflict))
select website_pageview_id, website_session_id, created_at,
       lower(case when rtrim(trimmed, '/') = '' and trimmed like '/%' then '/' else rtrim(trimmed, '/') end) as pageview_url
from ok
