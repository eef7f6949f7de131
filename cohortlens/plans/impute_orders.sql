-- Orders with missing attributes filled from the customer's other orders (DuckDB dialect).
WITH o AS (SELECT DISTINCT * FROM spot_orders),
med AS (
  SELECT customer_id, quantile_cont(travel_fare, 0.5) AS fare, quantile_cont(driver_rating, 0.5) AS rating
  FROM o GROUP BY 1
),
modes AS (
  SELECT customer_id, k, val FROM (
    SELECT customer_id, k, val, row_number() OVER (PARTITION BY customer_id, k ORDER BY count(*) DESC, val) AS rk
    FROM (
      SELECT customer_id, 'b' AS k, business_types_id AS val FROM o WHERE business_types_id IS NOT NULL
      UNION ALL SELECT customer_id, 'p', pickup_cluster_id FROM o WHERE pickup_cluster_id IS NOT NULL
      UNION ALL SELECT customer_id, 'd', drop_cluster_id FROM o WHERE drop_cluster_id IS NOT NULL
    ) GROUP BY customer_id, k, val
  ) WHERE rk = 1
)
SELECT o.order_id, o.customer_id,
  coalesce(o.travel_fare, med.fare) AS travel_fare,
  coalesce(o.driver_rating, med.rating) AS driver_rating,
  coalesce(o.business_types_id, b.val)::INTEGER AS business_types_id,
  coalesce(o.pickup_cluster_id, p.val)::INTEGER AS pickup_cluster_id,
  coalesce(o.drop_cluster_id, d.val)::INTEGER AS drop_cluster_id,
  coalesce(o.discount, 0.0) AS discount
FROM o
LEFT JOIN med USING (customer_id)
LEFT JOIN modes b ON b.customer_id = o.customer_id AND b.k = 'b'
LEFT JOIN modes p ON p.customer_id = o.customer_id AND p.k = 'p'
LEFT JOIN modes d ON d.customer_id = o.customer_id AND d.k = 'd'
