-- Clean sessions: one row per id, tracking values trimmed and lower-cased, rejects left out.
with d as (select distinct * from website_sessions where website_session_id is not null),
     conflict as (select website_session_id from d group by 1 having count(*) > 1)
select website_session_id, created_at,
       nullif(lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')), '') as utm_source,
       nullif(lower(regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g')), '') as utm_campaign,
       nullif(lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')), '') as device_type,
       http_referer
from d
where created_at is not null and website_session_id not in (select website_session_id from conflict)
