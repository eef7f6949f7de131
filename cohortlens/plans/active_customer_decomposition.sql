-- Active customers and orders split by lifecycle status (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders FROM o GROUP BY 1, 2),
s AS (
  SELECT a.customer_id, a.month, a.orders,
    CASE
      WHEN date_trunc('month', f.first_order_date)::DATE = a.month THEN 'new'
      WHEN EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE) THEN 'retained'
      WHEN EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id AND b.month < a.month) THEN 'reactivated'
      ELSE 'unmatched'
    END AS status
  FROM cm a LEFT JOIN first_orders f ON f.customer_id = a.customer_id
)
SELECT s.month, c.geo_region_id,
  count(*)::BIGINT AS active_customers, sum(s.orders)::BIGINT AS active_orders,
  count(*) FILTER (WHERE status = 'new')::BIGINT AS new_customers,
  coalesce(sum(s.orders) FILTER (WHERE status = 'new'), 0)::BIGINT AS new_orders,
  count(*) FILTER (WHERE status = 'retained')::BIGINT AS retained_customers,
  coalesce(sum(s.orders) FILTER (WHERE status = 'retained'), 0)::BIGINT AS retained_orders,
  count(*) FILTER (WHERE status = 'reactivated')::BIGINT AS reactivated_customers,
  coalesce(sum(s.orders) FILTER (WHERE status = 'reactivated'), 0)::BIGINT AS reactivated_orders,
  count(*) FILTER (WHERE status = 'unmatched')::BIGINT AS unmatched_customers,
  coalesce(sum(s.orders) FILTER (WHERE status = 'unmatched'), 0)::BIGINT AS unmatched_orders
FROM s LEFT JOIN customers c ON c.id = s.customer_id
GROUP BY 1, 2
