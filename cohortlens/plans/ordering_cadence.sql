-- Median stored day gap per customer (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m)
SELECT customer_id, (SELECT m FROM mm) AS month_start_date,
       quantile_cont(days_gap_betw_orders::DOUBLE, 0.5) AS avg_ordering_days
FROM so GROUP BY 1
