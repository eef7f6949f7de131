SELECT customer_id,
       CASE WHEN f.customer_id IS NULL THEN c.geo_region_id ELSE f.geo_region_id END AS geo_region_id,
       least(f.first_order_date, o.seen) AS first_order_date,
       f.first_order_date AS stored_date,
       CASE WHEN f.customer_id IS NULL THEN 'new' WHEN o.seen < f.first_order_date THEN 'earlier' ELSE 'same' END AS change
FROM (SELECT customer_id FROM spot_orders UNION SELECT customer_id FROM first_orders) ids
LEFT JOIN first_orders f USING (customer_id)
LEFT JOIN (SELECT customer_id, min(order_date) AS seen FROM spot_orders GROUP BY customer_id) o USING (customer_id)
LEFT JOIN customers c ON c.id = ids.customer_id
