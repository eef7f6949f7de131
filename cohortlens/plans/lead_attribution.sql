-- Eligible spot-lead rows after the one-to-many joins, per month, region name and channel (DuckDB dialect).
WITH j AS (
  SELECT date_trunc('month', l.sf_created_at)::DATE AS month, d.geo_region_curated AS region_name,
         CASE a.attribution WHEN 5 THEN 'FOS' WHEN 3 THEN 'attribution_paid' WHEN 7 THEN 'attribution_referrer'
              ELSE 'attribution_organic' END AS attribution
  FROM leads l
  JOIN lead_details d ON d.lead_spot_id = l.id
  LEFT JOIN lead_phones p ON p.detail_id = d.id
  LEFT JOIN lead_attributions a ON a.lead_id = l.id
  WHERE l.type = 'Sf::Lead::Spot' AND l.object_type = 1
    AND d.lead_source IS NOT NULL AND d.lead_source <> 'Secondary Data'
)
SELECT j.month, j.region_name, g.id AS geo_region_id, j.attribution, count(*)::BIGINT AS leads
FROM j LEFT JOIN geo_regions g ON g.name = j.region_name
GROUP BY 1, 2, 3, 4
