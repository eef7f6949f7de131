-- Retention measures summed over every region row per month (DuckDB dialect).
-- requires: retention_metrics
SELECT month, 0 AS geo_region_id,
  coalesce(sum(customers_who_ordered_in_previous_month), 0)::BIGINT AS customers_who_ordered_in_previous_month,
  coalesce(sum(customers_retained), 0)::BIGINT AS customers_retained,
  coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
  coalesce(sum(m1_customers_retained), 0)::BIGINT AS m1_customers_retained,
  coalesce(sum(m1_total_orders), 0)::BIGINT AS m1_total_orders,
  coalesce(sum(m1_retention_history), 0)::BIGINT AS m1_retention_history
FROM retention_metrics GROUP BY month
