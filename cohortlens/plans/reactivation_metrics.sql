-- Reactivation metrics from set definitions (DuckDB dialect), used to test the Spark plan.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
         year(order_date) * 12 + month(order_date) AS mi, count(*)::BIGINT AS n
  FROM o GROUP BY 1, 2, 3
),
cust AS (SELECT id AS customer_id, geo_region_id FROM customers WHERE geo_region_id BETWEEN 0 AND 30),
c AS (
  SELECT cm.*, cust.geo_region_id,
         cm.mi - (SELECT max(p.mi) FROM cm p WHERE p.customer_id = cm.customer_id AND p.mi < cm.mi) AS gap
  FROM cm JOIN cust USING (customer_id)
),
re AS (
  SELECT *, CASE WHEN gap = 2 THEN 'g30_l60' WHEN gap = 3 THEN 'g60_l90' WHEN gap = 4 THEN 'g90_l120'
                 ELSE 'g120' END AS band
  FROM c WHERE gap >= 2
),
blk0 AS (SELECT month AS t, * FROM re),
blk1 AS (
  SELECT (re.month + INTERVAL 1 MONTH)::DATE AS t, re.* FROM re
  WHERE EXISTS (SELECT 1 FROM cm q WHERE q.customer_id = re.customer_id AND q.mi = re.mi + 1)
),
blk2 AS (
  SELECT (re.month + INTERVAL 2 MONTH)::DATE AS t, re.* FROM re
  WHERE EXISTS (SELECT 1 FROM cm q WHERE q.customer_id = re.customer_id AND q.mi = re.mi + 1)
    AND EXISTS (SELECT 1 FROM cm q WHERE q.customer_id = re.customer_id AND q.mi = re.mi + 2)
),
s0 AS (
  SELECT t, geo_region_id, count(*) AS c, count(*) FILTER (WHERE n <= 2) AS l2, count(*) FILTER (WHERE n >= 3) AS g3,
    count(*) FILTER (WHERE band = 'g30_l60') AS b2, count(*) FILTER (WHERE band = 'g60_l90') AS b3,
    count(*) FILTER (WHERE band = 'g90_l120') AS b4, count(*) FILTER (WHERE band = 'g120') AS b5,
    sum(n) AS o, coalesce(sum(n) FILTER (WHERE n <= 2), 0) AS ol2, coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS og3
  FROM blk0 GROUP BY 1, 2
),
s1 AS (
  SELECT t, geo_region_id, count(*) AS c, count(*) FILTER (WHERE n <= 2) AS l2, count(*) FILTER (WHERE n >= 3) AS g3,
    count(*) FILTER (WHERE band = 'g30_l60') AS b2, count(*) FILTER (WHERE band = 'g60_l90') AS b3,
    count(*) FILTER (WHERE band = 'g90_l120') AS b4, count(*) FILTER (WHERE band = 'g120') AS b5,
    sum(n) AS o, coalesce(sum(n) FILTER (WHERE n <= 2), 0) AS ol2, coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS og3
  FROM blk1 GROUP BY 1, 2
),
s2 AS (
  SELECT t, geo_region_id, count(*) AS c, count(*) FILTER (WHERE n <= 2) AS l2, count(*) FILTER (WHERE n >= 3) AS g3,
    count(*) FILTER (WHERE band = 'g30_l60') AS b2, count(*) FILTER (WHERE band = 'g60_l90') AS b3,
    count(*) FILTER (WHERE band = 'g90_l120') AS b4, count(*) FILTER (WHERE band = 'g120') AS b5,
    sum(n) AS o, coalesce(sum(n) FILTER (WHERE n <= 2), 0) AS ol2, coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS og3
  FROM blk2 GROUP BY 1, 2
),
last_before AS (
  SELECT s.t, s.geo_region_id, p.customer_id,
         year(s.t) * 12 + month(s.t) - max(p.mi) AS d
  FROM s0 s
  JOIN cust ON cust.geo_region_id = s.geo_region_id
  JOIN cm p ON p.customer_id = cust.customer_id AND p.month < s.t
  GROUP BY 1, 2, 3
),
acc AS (
  SELECT t, geo_region_id, count(*) FILTER (WHERE d >= 2) AS a,
    count(*) FILTER (WHERE d = 2) AS a2, count(*) FILTER (WHERE d = 3) AS a3,
    count(*) FILTER (WHERE d = 4) AS a4, count(*) FILTER (WHERE d >= 5) AS a5
  FROM last_before GROUP BY 1, 2
)
SELECT s0.t AS month, s0.geo_region_id,
  coalesce(acc.a, 0)::BIGINT AS acc_customers, coalesce(acc.a2, 0)::BIGINT AS acc_g30_l60,
  coalesce(acc.a3, 0)::BIGINT AS acc_g60_l90, coalesce(acc.a4, 0)::BIGINT AS acc_g90_l120,
  coalesce(acc.a5, 0)::BIGINT AS acc_g120,
  s0.c::BIGINT AS reactivated_customers, s0.l2::BIGINT AS reactivated_l2, s0.g3::BIGINT AS reactivated_g3,
  s0.b2::BIGINT AS reactivated_g30_l60, s0.b3::BIGINT AS reactivated_g60_l90, s0.b4::BIGINT AS reactivated_g90_l120,
  s0.b5::BIGINT AS reactivated_g120, s0.o::BIGINT AS orders, s0.ol2::BIGINT AS orders_l2, s0.og3::BIGINT AS orders_g3,
  s1.c::BIGINT AS reactivated_customers_m1, s1.l2::BIGINT AS reactivated_l2_m1, s1.g3::BIGINT AS reactivated_g3_m1,
  s1.b2::BIGINT AS reactivated_g30_l60_m1, s1.b3::BIGINT AS reactivated_g60_l90_m1, s1.b4::BIGINT AS reactivated_g90_l120_m1,
  s1.b5::BIGINT AS reactivated_g120_m1, s1.o::BIGINT AS orders_m1, s1.ol2::BIGINT AS orders_l2_m1, s1.og3::BIGINT AS orders_g3_m1,
  s2.c::BIGINT AS reactivated_customers_m2, s2.l2::BIGINT AS reactivated_l2_m2, s2.g3::BIGINT AS reactivated_g3_m2,
  s2.b2::BIGINT AS reactivated_g30_l60_m2, s2.b3::BIGINT AS reactivated_g60_l90_m2, s2.b4::BIGINT AS reactivated_g90_l120_m2,
  s2.b5::BIGINT AS reactivated_g120_m2, s2.o::BIGINT AS orders_m2, s2.ol2::BIGINT AS orders_l2_m2, s2.og3::BIGINT AS orders_g3_m2
FROM s0
LEFT JOIN acc ON acc.t = s0.t AND acc.geo_region_id = s0.geo_region_id
LEFT JOIN s1 ON s1.t = s0.t AND s1.geo_region_id = s0.geo_region_id
LEFT JOIN s2 ON s2.t = s0.t AND s2.geo_region_id = s0.geo_region_id
WHERE NOT (s0.geo_region_id = 8 AND s0.t < DATE '2020-09-01')
