-- Distinct app sessions in the month before the snapshot month (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
cust AS (SELECT DISTINCT customer_id FROM so),
s AS (
  SELECT customer_id, count(DISTINCT session_id) AS n FROM app_sessions, mm
  WHERE customer_id IS NOT NULL AND started_at >= (mm.m - INTERVAL 1 MONTH) AND started_at < mm.m::TIMESTAMP
  GROUP BY 1
)
SELECT cust.customer_id, (SELECT m FROM mm) AS month_start_date, coalesce(s.n, 0)::BIGINT AS last_month_sessions
FROM cust LEFT JOIN s USING (customer_id)
