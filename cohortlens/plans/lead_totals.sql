-- New leads per month and region id, unknown regions as 20, plus a national row (DuckDB dialect).
WITH j AS (
  SELECT date_trunc('month', l.sf_created_at)::DATE AS month, coalesce(g.id, 20) AS geo_region_id
  FROM leads l
  JOIN lead_details d ON d.lead_spot_id = l.id
  LEFT JOIN lead_phones p ON p.detail_id = d.id
  LEFT JOIN lead_attributions a ON a.lead_id = l.id
  LEFT JOIN geo_regions g ON g.name = d.geo_region_curated
  WHERE l.type = 'Sf::Lead::Spot' AND l.object_type = 1
    AND d.lead_source IS NOT NULL AND d.lead_source <> 'Secondary Data'
)
SELECT month, geo_region_id::INTEGER AS geo_region_id, count(*)::BIGINT AS leads FROM j GROUP BY 1, 2
UNION ALL
SELECT month, 0, count(*)::BIGINT FROM j GROUP BY 1
