with v as (
  select distinct u.user_id, s.website_session_id, s.created_at,
         case when utm_source in ('gsearch', 'bsearch') then utm_source
              when utm_source is null and http_referer is not null then 'organic_search'
              when utm_source is null then 'direct_type' end as channel
  from website_sessions s join session_users u using (website_session_id) where u.user_id is not null),
placed as (select *, row_number() over (partition by user_id order by created_at, website_session_id) as place from v),
users as (
  select a.channel, b.created_at is not null as came_back,
         floor(epoch(coalesce(b.created_at, (select max(created_at) from website_sessions)) - a.created_at) / 86400)::int as days
  from placed a left join placed b on b.user_id = a.user_id and b.place = 2 where a.place = 1),
days as (
  select channel, days, count(*) filter (came_back) as returned from users group by 1, 2),
risk as (
  select d.*, (select count(*) from users u where u.channel is not distinct from d.channel and u.days >= d.days) as at_risk
  from days d where returned > 0)
select channel as first_channel, days, at_risk, returned,
       product(1 - returned / at_risk) over (partition by channel order by days) as share_not_returned
from risk
