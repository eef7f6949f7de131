-- Lifetime fare value per customer at the default snapshot month (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m)
SELECT customer_id, (SELECT m FROM mm) AS month_start_date, coalesce(sum(travel_fare), 0.0) AS ltv FROM so GROUP BY 1
