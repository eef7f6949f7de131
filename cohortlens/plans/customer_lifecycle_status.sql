-- Lifecycle status of each active customer-month (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders FROM o GROUP BY 1, 2)
SELECT a.customer_id, a.month, a.orders,
  CASE
    WHEN date_trunc('month', f.first_order_date)::DATE = a.month THEN 'new'
    WHEN EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE) THEN 'retained'
    WHEN EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id AND b.month < a.month) THEN 'reactivated'
    ELSE 'unmatched'
  END AS status
FROM cm a LEFT JOIN first_orders f ON f.customer_id = a.customer_id
