-- Month-region cells whose order count grew after publication on the 5th of the next month (DuckDB dialect).
WITH o AS (
  SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_date) AS order_date, min(loaded_at) AS loaded_at
  FROM spot_orders GROUP BY 1
),
x AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, c.geo_region_id, o.loaded_at,
         (date_trunc('month', o.order_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY)::TIMESTAMP AS publish_at
  FROM o LEFT JOIN customers c ON c.id = o.customer_id
),
agg AS (
  SELECT month, geo_region_id, count(*) FILTER (WHERE loaded_at < publish_at)::BIGINT AS published_orders,
         count(*)::BIGINT AS final_orders
  FROM x GROUP BY 1, 2
)
SELECT month, geo_region_id, published_orders, final_orders, (final_orders - published_orders)::BIGINT AS late_orders
FROM agg WHERE final_orders > published_orders
