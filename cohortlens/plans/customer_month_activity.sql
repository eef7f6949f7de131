-- Customer-month activity from set definitions (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders)
SELECT o.customer_id, date_trunc('month', o.order_date)::DATE AS month, count(*)::BIGINT AS orders,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       any_value(c.geo_region_id) AS geo_region_id,
       CASE any_value(c.frequency) WHEN 4 THEN 'business' WHEN 5 THEN 'personal' ELSE 'others' END AS segment
FROM o LEFT JOIN customers c ON c.id = o.customer_id
GROUP BY 1, 2
