-- Sessions per ISO weekday and hour, with the number of calendar days of that weekday
-- between the first and last session date and the average sessions per such day.
with s as (select distinct website_session_id, created_at from website_sessions),
     span as (select min(cast(created_at as date)) as lo, max(cast(created_at as date)) as hi
              from website_sessions),
     calendar as (select unnest(generate_series(lo, hi, interval 1 day)) as day from span),
     days as (select cast(isodow(day) as integer) as weekday, count(*) as days from calendar group by 1),
     counts as (select cast(isodow(created_at) as integer) as weekday,
                       cast(hour(created_at) as integer) as hr,
                       count(*) as sessions
                from s group by 1, 2)
select c.weekday, c.hr, c.sessions, d.days, c.sessions::double / d.days as avg_sessions
from counts c left join days d on d.weekday = c.weekday
