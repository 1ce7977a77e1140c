with visits as (
    select distinct u.user_id, s.website_session_id, date_trunc('month', s.created_at) as month
    from website_sessions s join session_users u using (website_session_id)
    where u.user_id is not null
), firsts as (
    select user_id, min(month) as cohort from visits group by user_id
), sizes as (
    select cohort, count(*) as cohort_users from firsts group by cohort
), paid as (
    select distinct order_id, website_session_id, price_usd from shop_orders
)
select year(cohort) as cohort_yr, month(cohort) as cohort_mo,
       date_diff('month', cohort, month) as months_since_first,
       cohort_users,
       count(distinct user_id) as active_users,
       count(distinct user_id) / cohort_users as retention,
       count(distinct order_id) as orders,
       sum(price_usd) as revenue
from visits join firsts using (user_id) join sizes using (cohort) left join paid using (website_session_id)
group by cohort, month, cohort_users
