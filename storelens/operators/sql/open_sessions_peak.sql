with spans as (
  select website_session_id, min(created_at) as opened, max(created_at) as closed from website_pageviews group by 1),
instants as (
  select opened as instant from spans union select distinct date_trunc('hour', created_at) from website_pageviews),
counted as (select instant, count(*) as n from instants join spans on instant between opened and closed group by instant),
ranked as (
  select date_trunc('hour', instant) as hour, n, instant,
         row_number() over (partition by date_trunc('hour', instant) order by n desc, instant) as place
  from counted),
hours as (select distinct date_trunc('hour', created_at) as hour from website_pageviews)
select hour, n as peak_sessions, instant as peak_at from ranked join hours using (hour) where place = 1
