-- Acquisition rows plus national rows, joined to lead totals (DuckDB dialect).
-- requires: acquisition_metrics, lead_totals
SELECT u.*, lt.leads
FROM (
  SELECT * FROM acquisition_metrics WHERE geo_region_id <> 0
  UNION ALL BY NAME
  SELECT month, 0 AS geo_region_id,
         coalesce(sum(COLUMNS(* EXCLUDE (month, geo_region_id))), 0)::BIGINT
  FROM acquisition_metrics GROUP BY month
) u
LEFT JOIN lead_totals lt USING (month, geo_region_id)
