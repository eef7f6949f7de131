-- National first, then every region with reactivation rows, labelled (DuckDB dialect).
-- requires: reactivation_metrics
WITH ids AS (SELECT DISTINCT geo_region_id FROM reactivation_metrics WHERE geo_region_id <> 0)
SELECT 0 AS geo_region_id, 'national' AS label, 0 AS position
UNION ALL
SELECT ids.geo_region_id, coalesce(g.name, 'geo_region_id_' || ids.geo_region_id::VARCHAR),
       (row_number() OVER (ORDER BY ids.geo_region_id))::INTEGER
FROM ids LEFT JOIN geo_regions g ON g.id = ids.geo_region_id
