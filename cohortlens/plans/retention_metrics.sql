-- Retention metrics from set definitions (DuckDB dialect), used to test the Spark plan.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS n
  FROM o GROUP BY 1, 2
),
c AS (
  SELECT cm.*, cu.geo_region_id FROM cm JOIN customers cu ON cu.id = cm.customer_id
  WHERE cu.geo_region_id IS NOT NULL
),
f AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM cm p WHERE p.customer_id = c.customer_id AND p.month = (c.month - INTERVAL 1 MONTH)::DATE) AS in1,
    EXISTS (SELECT 1 FROM cm p WHERE p.customer_id = c.customer_id AND p.month = (c.month - INTERVAL 2 MONTH)::DATE) AS in2,
    EXISTS (SELECT 1 FROM cm p WHERE p.customer_id = c.customer_id AND p.month = (c.month - INTERVAL 3 MONTH)::DATE) AS in3
  FROM c
),
a1 AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, geo_region_id, count(*) AS a FROM c GROUP BY 1, 2),
a2 AS (SELECT (month + INTERVAL 2 MONTH)::DATE AS month, geo_region_id, count(*) AS a FROM c GROUP BY 1, 2),
a3 AS (SELECT (month + INTERVAL 3 MONTH)::DATE AS month, geo_region_id, count(*) AS a FROM c GROUP BY 1, 2),
chain AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, geo_region_id, count(*) AS a FROM f WHERE in1 GROUP BY 1, 2),
r AS (
  SELECT month, geo_region_id, count(*) AS c, count(*) FILTER (WHERE n <= 2) AS cl,
         count(*) FILTER (WHERE n >= 3) AS ch, sum(n) AS o,
         sum(n) FILTER (WHERE n <= 2) AS ol, sum(n) FILTER (WHERE n >= 3) AS oh
  FROM f WHERE in1 GROUP BY 1, 2
),
r2 AS (
  SELECT month, geo_region_id, count(*) AS c, count(*) FILTER (WHERE n <= 2) AS cl,
         count(*) FILTER (WHERE n >= 3) AS ch, sum(n) AS o,
         sum(n) FILTER (WHERE n <= 2) AS ol, sum(n) FILTER (WHERE n >= 3) AS oh
  FROM f WHERE in1 AND in2 GROUP BY 1, 2
),
h AS (SELECT month, geo_region_id, count(*) AS c FROM f WHERE in1 AND in2 AND in3 GROUP BY 1, 2)
SELECT a1.month, a1.geo_region_id,
  a1.a::BIGINT AS customers_who_ordered_in_previous_month,
  coalesce(r.c, 0)::BIGINT AS customers_retained,
  coalesce(r.cl, 0)::BIGINT AS less_than_two_order_customers,
  coalesce(r.ch, 0)::BIGINT AS greater_than_two_order_customers,
  coalesce(r.o, 0)::BIGINT AS total_orders,
  r.ol::BIGINT AS orders_less_than_2,
  r.oh::BIGINT AS orders_greater_than_2,
  a2.a::BIGINT AS m_1_customers_who_ordered_in_last_to_last_month,
  coalesce(r2.c, 0)::BIGINT AS m1_customers_retained,
  coalesce(r2.cl, 0)::BIGINT AS m1_less_than_two_order_customers,
  coalesce(r2.ch, 0)::BIGINT AS m1_greater_than_two_order_customers,
  CASE WHEN chain.a IS NULL THEN NULL ELSE coalesce(r2.o, 0) END::BIGINT AS m1_total_orders,
  r2.ol::BIGINT AS m1_orders_less_than_2,
  r2.oh::BIGINT AS m1_orders_greater_than_2,
  coalesce(h.c, 0)::BIGINT AS m1_retention_history
FROM a1
JOIN a2 USING (month, geo_region_id)
JOIN a3 USING (month, geo_region_id)
LEFT JOIN chain USING (month, geo_region_id)
LEFT JOIN r USING (month, geo_region_id)
LEFT JOIN r2 USING (month, geo_region_id)
LEFT JOIN h USING (month, geo_region_id)
WHERE a1.month <= (SELECT max(month) FROM cm)
  AND NOT (a1.geo_region_id = 8 AND a1.month < DATE '2020-09-01')
