-- Active months per 30-day tenure period (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
a AS (SELECT customer_id, count(DISTINCT date_trunc('month', order_date)) AS months FROM so GROUP BY 1)
SELECT a.customer_id, (SELECT m FROM mm) AS month_start_date,
       a.months::DOUBLE / nullif(floor(((SELECT m FROM mm) - f.first_order_date) / 30), 0) AS activity_index
FROM a LEFT JOIN first_orders f USING (customer_id)
