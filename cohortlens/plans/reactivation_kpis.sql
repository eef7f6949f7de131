-- Reactivation ratios with national rows, lag over each region's previous row (DuckDB dialect).
-- requires: reactivation_metrics
WITH u AS (
  SELECT * FROM reactivation_metrics WHERE geo_region_id <> 0
  UNION ALL BY NAME
  SELECT month, 0 AS geo_region_id, coalesce(sum(COLUMNS(* EXCLUDE (month, geo_region_id))), 0)::BIGINT
  FROM reactivation_metrics GROUP BY month
)
SELECT month, geo_region_id,
  round_even(orders::DOUBLE / nullif(reactivated_customers, 0) * 100, 0) / 100 AS orders_per_customer,
  round_even(reactivated_g3::DOUBLE / nullif(reactivated_customers, 0) * 100 * 100, 0) / 100 AS heavy_pct,
  round_even(reactivated_customers::DOUBLE / nullif(acc_customers, 0) * 100 * 100, 0) / 100 AS reactivation_pct,
  (lag(reactivated_customers) OVER w - reactivated_customers_m1)::BIGINT AS zero_order_customer,
  round_even(reactivated_customers_m1::DOUBLE / nullif(lag(reactivated_customers) OVER w, 0) * 100 * 100, 0) / 100 AS retention_pct,
  round_even(orders_m1::DOUBLE / nullif(reactivated_customers_m1, 0) * 100, 0) / 100 AS orders_per_customer_m1
FROM u
WINDOW w AS (PARTITION BY geo_region_id ORDER BY month)
