-- Cohort fare value by age in months with a running total (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, travel_fare FROM spot_orders),
fo AS (
  SELECT customer_id, geo_region_id, date_trunc('month', first_order_date)::DATE AS cohort_month
  FROM first_orders WHERE geo_region_id IS NOT NULL
),
sizes AS (SELECT cohort_month, geo_region_id, count(*)::BIGINT AS cohort_size FROM fo GROUP BY 1, 2),
x AS (
  SELECT fo.cohort_month, fo.geo_region_id, o.travel_fare,
         ((year(o.order_date) * 12 + month(o.order_date)) - (year(fo.cohort_month) * 12 + month(fo.cohort_month)))::INTEGER AS age
  FROM o JOIN fo USING (customer_id)
),
a AS (
  SELECT cohort_month, geo_region_id, age, coalesce(sum(travel_fare), 0.0) AS fare
  FROM x WHERE age >= 0 GROUP BY 1, 2, 3
)
SELECT a.cohort_month, a.geo_region_id, a.age, s.cohort_size, a.fare,
       sum(a.fare) OVER (PARTITION BY a.cohort_month, a.geo_region_id ORDER BY a.age) AS cumulative_fare,
       sum(a.fare) OVER (PARTITION BY a.cohort_month, a.geo_region_id ORDER BY a.age) / s.cohort_size AS cumulative_fare_per_member
FROM a JOIN sizes s USING (cohort_month, geo_region_id)
