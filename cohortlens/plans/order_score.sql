-- Weighted order counts of the three latest active months (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
cm AS (SELECT customer_id, date_trunc('month', order_date) AS month, count(*) AS n FROM so GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month DESC) AS rk FROM cm)
SELECT customer_id, (SELECT m FROM mm) AS month_start_date,
       sum(CASE rk WHEN 1 THEN 5 * n WHEN 2 THEN 3 * n WHEN 3 THEN 2 * n ELSE 0 END)::BIGINT AS order_score
FROM r GROUP BY 1
