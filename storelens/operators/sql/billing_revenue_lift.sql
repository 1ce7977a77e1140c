-- Revenue lift per billing view of the treatment page over the control.
with per_view as (
       select v.pageview_url as billing_page,
              count(v.website_session_id) as sessions,
              sum(o.price_usd)::double / nullif(count(v.website_session_id), 0)::double as revenue_per_billing_page
       from (select distinct * from website_pageviews) v
       left join (select distinct * from shop_orders) o on v.website_session_id = o.website_session_id
       where v.created_at > timestamp '2012-09-10 00:00:00' and v.created_at < timestamp '2012-11-10 00:00:00'
         and v.pageview_url in ('/billing', '/billing-2')
       group by 1),
     lift as (
       select max(case when billing_page = '/billing' then revenue_per_billing_page end) as control_revenue,
              max(case when billing_page = '/billing-2' then revenue_per_billing_page end) as treatment_revenue,
              max(case when billing_page = '/billing-2' then revenue_per_billing_page end)
                - max(case when billing_page = '/billing' then revenue_per_billing_page end) as lift
       from per_view)
select * from lift
