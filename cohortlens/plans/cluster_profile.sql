-- Distinct count and most frequent value (smallest on a tie) of type and clusters (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m),
v AS (
  SELECT customer_id, 'b' AS k, business_types_id AS val FROM so WHERE business_types_id IS NOT NULL
  UNION ALL SELECT customer_id, 'p', pickup_cluster_id FROM so WHERE pickup_cluster_id IS NOT NULL
  UNION ALL SELECT customer_id, 'd', drop_cluster_id FROM so WHERE drop_cluster_id IS NOT NULL
),
c AS (SELECT customer_id, k, val, count(*) AS n FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, k ORDER BY n DESC, val ASC) AS rk,
             count(*) OVER (PARTITION BY customer_id, k) AS d FROM c),
top AS (SELECT customer_id, k, val, d FROM r WHERE rk = 1),
cust AS (SELECT DISTINCT customer_id FROM so)
SELECT cust.customer_id, (SELECT m FROM mm) AS month_start_date,
  coalesce(b.d, 0)::BIGINT AS unique_business_count, b.val::INTEGER AS freq_business_id,
  coalesce(p.d, 0)::BIGINT AS unique_pickup_cluster_count, p.val::INTEGER AS freq_pickup_cluster_id,
  coalesce(dd.d, 0)::BIGINT AS unique_drop_cluster_count, dd.val::INTEGER AS freq_drop_cluster_id
FROM cust
LEFT JOIN top b ON b.customer_id = cust.customer_id AND b.k = 'b'
LEFT JOIN top p ON p.customer_id = cust.customer_id AND p.k = 'p'
LEFT JOIN top dd ON dd.customer_id = cust.customer_id AND dd.k = 'd'
