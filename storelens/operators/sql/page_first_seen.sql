-- Lowest pageview id ever recorded for the treatment landing page.
select min(website_pageview_id) as first_pageview_id
from website_pageviews
where pageview_url = '/lander-1'
