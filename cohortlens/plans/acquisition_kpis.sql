-- Derived acquisition ratios over the funnel, lag over each region's previous row (DuckDB dialect).
-- requires: acquisition_funnel
SELECT month, geo_region_id,
  round_even(customers::DOUBLE / nullif(leads, 0) * 100 * 100, 0) / 100 AS conversion_pct,
  round_even(orders::DOUBLE / nullif(customers, 0) * 100, 0) / 100 AS order_per_customer,
  round_even(orders_greater_3::DOUBLE / nullif(customer_greater_3, 0) * 100, 0) / 100 AS order_per_customer_heavy,
  (lag(customers) OVER w - customers_m_1)::BIGINT AS zero_order_customers,
  round_even(orders_m_1::DOUBLE / nullif(customers_m_1, 0) * 100, 0) / 100 AS orders_per_customer_m1,
  round_even(customers_m_1::DOUBLE / nullif(lag(customers) OVER w, 0) * 100 * 100, 0) / 100 AS retention_pct,
  round_even(customer_greater_3_m_1::DOUBLE / nullif(customers_m_1, 0) * 100 * 100, 0) / 100 AS heavy_active_pct
FROM acquisition_funnel
WINDOW w AS (PARTITION BY geo_region_id ORDER BY month)
