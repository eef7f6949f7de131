-- Memberships started in the six months before the snapshot month (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
cust AS (SELECT DISTINCT customer_id FROM so),
s AS (
  SELECT customer_id, count(*) AS n FROM subscriptions, mm
  WHERE start_date >= (mm.m - INTERVAL 6 MONTH)::DATE AND start_date < mm.m GROUP BY 1
)
SELECT cust.customer_id, (SELECT m FROM mm) AS month_start_date, coalesce(s.n, 0)::BIGINT AS gold_subscriptions,
       coalesce(s.n, 0) > 0 AS is_gold
FROM cust LEFT JOIN s USING (customer_id)
