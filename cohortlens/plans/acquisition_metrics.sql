-- Acquisition metrics from set definitions (DuckDB dialect), used to test the Spark plan.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS n
  FROM o GROUP BY 1, 2
),
fo AS (
  SELECT customer_id, geo_region_id, date_trunc('month', first_order_date)::DATE AS cohort
  FROM first_orders WHERE geo_region_id IS NOT NULL
),
x AS (SELECT cm.*, fo.geo_region_id, fo.cohort FROM cm JOIN fo USING (customer_id)),
new_block AS (
  SELECT month, geo_region_id, count(*) AS c,
         count(*) FILTER (WHERE n <= 2) AS cl, count(*) FILTER (WHERE n >= 3) AS ch,
         sum(n) AS o, coalesce(sum(n) FILTER (WHERE n <= 2), 0) AS ol,
         coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS oh
  FROM x WHERE cohort = month GROUP BY 1, 2
),
m1_block AS (
  SELECT month, geo_region_id, count(*) AS c,
         count(*) FILTER (WHERE n <= 2) AS cl, count(*) FILTER (WHERE n >= 3) AS ch,
         sum(n) AS o, coalesce(sum(n) FILTER (WHERE n <= 2), 0) AS ol,
         coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS oh
  FROM x WHERE cohort = (month - INTERVAL 1 MONTH)::DATE GROUP BY 1, 2
),
m2_block AS (
  SELECT x.month, x.geo_region_id, count(*) AS c
  FROM x JOIN cm p ON p.customer_id = x.customer_id AND p.month = (x.month - INTERVAL 1 MONTH)::DATE
  WHERE x.cohort = (x.month - INTERVAL 2 MONTH)::DATE
  GROUP BY 1, 2
)
SELECT n.month, n.geo_region_id,
       n.c::BIGINT AS customers, n.cl::BIGINT AS customer_less_2, n.ch::BIGINT AS customer_greater_3,
       n.o::BIGINT AS orders, n.ol::BIGINT AS orders_less_2, n.oh::BIGINT AS orders_greater_3,
       m1.c::BIGINT AS customers_m_1, m1.cl::BIGINT AS customer_less_2_m_1, m1.ch::BIGINT AS customer_greater_3_m_1,
       m1.o::BIGINT AS orders_m_1, m1.ol::BIGINT AS orders_less_2_m_1, m1.oh::BIGINT AS orders_greater_3_m_1,
       m2.c::BIGINT AS customers_m_2
FROM new_block n
LEFT JOIN m1_block m1 USING (month, geo_region_id)
LEFT JOIN m2_block m2 USING (month, geo_region_id)
WHERE NOT (n.geo_region_id = 8 AND n.month < DATE '2020-09-01')
