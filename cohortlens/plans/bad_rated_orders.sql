-- Poorly rated orders among each customer's last five (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rk FROM so)
SELECT customer_id, (SELECT m FROM mm) AS month_start_date,
       count(*) FILTER (WHERE driver_rating BETWEEN 1 AND 3)::BIGINT AS bad_rated_orders
FROM r WHERE rk <= 5 GROUP BY 1
