-- Customers dormant at the start of the latest order month (DuckDB dialect).
WITH m AS (SELECT date_trunc('month', max(order_date))::DATE AS m FROM spot_orders),
last_before AS (
  SELECT customer_id, max(order_date) AS last_order_date
  FROM spot_orders, m WHERE order_date < m.m GROUP BY 1
),
r AS (
  SELECT l.customer_id, l.last_order_date,
         ((year(m.m) * 12 + month(m.m)) - (year(l.last_order_date) * 12 + month(l.last_order_date)))::INTEGER AS months_dormant,
         EXISTS (SELECT 1 FROM spot_orders s WHERE s.customer_id = l.customer_id
                 AND date_trunc('month', s.order_date)::DATE = m.m) AS returned
  FROM last_before l, m
)
SELECT r.customer_id, c.geo_region_id, r.last_order_date, r.months_dormant,
       CASE WHEN months_dormant = 2 THEN 'g30_l60' WHEN months_dormant = 3 THEN 'g60_l90'
            WHEN months_dormant = 4 THEN 'g90_l120' ELSE 'g120' END AS band,
       r.returned
FROM r LEFT JOIN customers c ON c.id = r.customer_id
WHERE r.months_dormant >= 2
