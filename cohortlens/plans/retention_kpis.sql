-- Retention ratios with national rows, lag over each region's previous row (DuckDB dialect).
-- requires: retention_metrics
WITH u AS (
  SELECT * FROM retention_metrics WHERE geo_region_id <> 0
  UNION ALL BY NAME
  SELECT month, 0 AS geo_region_id, coalesce(sum(COLUMNS(* EXCLUDE (month, geo_region_id))), 0)::BIGINT
  FROM retention_metrics GROUP BY month
)
SELECT month, geo_region_id, customers_retained, m1_customers_retained,
  round_even(total_orders::DOUBLE / nullif(customers_retained, 0) * 100, 0) / 100 AS order_per_customer,
  (lag(customers_retained) OVER w - m1_customers_retained)::BIGINT AS zero_order_customer,
  round_even(m1_total_orders::DOUBLE / nullif(m1_customers_retained, 0) * 100, 0) / 100 AS m1_order_per_customer,
  round_even(m1_customers_retained::DOUBLE / nullif(lag(customers_retained) OVER w, 0) * 100 * 100, 0) / 100 AS retention_pct
FROM u
WINDOW w AS (PARTITION BY geo_region_id ORDER BY month)
