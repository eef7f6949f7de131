-- Share of active months with more than two orders (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
cm AS (SELECT customer_id, date_trunc('month', order_date) AS month, count(*) AS n FROM so GROUP BY 1, 2)
SELECT customer_id, (SELECT m FROM mm) AS month_start_date,
       (count(*) FILTER (WHERE n > 2))::DOUBLE / count(*) AS quality_months_prop
FROM cm GROUP BY 1
