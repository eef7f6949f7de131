-- Customers and orders as acquired + retained + reactivated, national rows included (DuckDB dialect).
-- requires: acquisition_metrics, retention_metrics, reactivation_metrics
WITH f AS (
  SELECT month, geo_region_id, customers AS c, orders AS o FROM acquisition_metrics
  UNION ALL SELECT month, geo_region_id, customers_retained, total_orders FROM retention_metrics
  UNION ALL SELECT month, geo_region_id, reactivated_customers, orders FROM reactivation_metrics
),
g AS (
  SELECT month, geo_region_id, c, o FROM f WHERE geo_region_id <> 0
  UNION ALL SELECT month, 0, c, o FROM f
)
SELECT month, geo_region_id, coalesce(sum(c), 0)::BIGINT AS total_customers, coalesce(sum(o), 0)::BIGINT AS total_orders
FROM g GROUP BY 1, 2
