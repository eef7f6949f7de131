-- requires: lead_attribution
SELECT month, CASE WHEN grouping(r.region) = 1 THEN 0 ELSE r.region END::INTEGER AS geo_region_id,
       CASE WHEN grouping(attribution) = 1 THEN 'all' ELSE attribution END AS attribution, sum(leads)::BIGINT AS leads
FROM (SELECT *, coalesce(geo_region_id, 20) AS region FROM lead_attribution) r
GROUP BY GROUPING SETS ((month, r.region, attribution), (month, r.region), (month, attribution), (month))
