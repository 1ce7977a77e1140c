-- Every distinct session with its first-review channel.
select distinct website_session_id, created_at,
       case when utm_source = 'gsearch' then 'gsearch'
            when utm_source = 'bsearch' then 'bsearch'
            when utm_source is null and http_referer is not null then 'organic_search'
            when utm_source is null and http_referer is null then 'direct_type'
       end as channel
from website_sessions
