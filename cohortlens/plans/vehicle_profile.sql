-- Distinct count and most used vehicle type per customer (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
c AS (SELECT customer_id, vehicle_id AS val, count(*) AS n FROM so WHERE vehicle_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, val ASC) AS rk,
             count(*) OVER (PARTITION BY customer_id) AS d FROM c),
cust AS (SELECT DISTINCT customer_id FROM so)
SELECT cust.customer_id, (SELECT m FROM mm) AS month_start_date,
  coalesce(r.d, 0)::BIGINT AS unique_vehicles_count, r.val::INTEGER AS freq_vehicle_id
FROM cust LEFT JOIN r ON r.customer_id = cust.customer_id AND r.rk = 1
