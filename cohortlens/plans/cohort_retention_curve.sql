-- Cohort activity by age in calendar months (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
fo AS (
  SELECT customer_id, geo_region_id, date_trunc('month', first_order_date)::DATE AS cohort_month
  FROM first_orders WHERE geo_region_id IS NOT NULL
),
sizes AS (SELECT cohort_month, geo_region_id, count(*)::BIGINT AS cohort_size FROM fo GROUP BY 1, 2),
x AS (
  SELECT fo.cohort_month, fo.geo_region_id, o.customer_id, o.order_id,
         ((year(o.order_date) * 12 + month(o.order_date)) - (year(fo.cohort_month) * 12 + month(fo.cohort_month)))::INTEGER AS age
  FROM o JOIN fo USING (customer_id)
)
SELECT x.cohort_month, x.geo_region_id, x.age, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT x.customer_id)::BIGINT AS active_customers, count(DISTINCT x.order_id)::BIGINT AS orders
FROM x JOIN sizes s USING (cohort_month, geo_region_id)
WHERE x.age >= 0
GROUP BY 1, 2, 3
