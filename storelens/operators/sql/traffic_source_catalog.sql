-- Distinct attribution triples before the cutoff.
select distinct utm_source, utm_campaign, http_referer
from website_sessions
where created_at < timestamp '2012-11-27 00:00:00'
