-- requires: first_orders_refresh
WITH active AS (
    SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) AS m FROM spot_orders
),
edges AS (SELECT min(m) AS first_month, max(m) AS last_month FROM active),
starts AS (
    SELECT a.customer_id, a.m AS begun FROM active a
    WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.m = a.m - 1)
),
spells AS (
    SELECT s.customer_id, s.begun, min(a.m) AS ended
    FROM starts s JOIN active a ON a.customer_id = s.customer_id AND a.m >= s.begun
    WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.m = a.m + 1)
    GROUP BY 1, 2
),
known AS (
    SELECT f.geo_region_id, s.ended - s.begun + 1 AS length, s.ended = e.last_month AS running,
           CASE WHEN year(f.first_order_date) * 12 + month(f.first_order_date) = s.begun THEN 'new' ELSE 'returned' END AS start
    FROM spells s CROSS JOIN edges e JOIN first_orders_refresh f ON f.customer_id = s.customer_id
    WHERE s.begun > e.first_month AND f.geo_region_id IS NOT NULL
),
ages AS (
    SELECT k.geo_region_id, k.start, g.age::INTEGER AS age,
           count(*) FILTER (WHERE k.length > g.age OR (k.length = g.age AND NOT k.running)) AS at_risk,
           count(*) FILTER (WHERE k.length = g.age AND NOT k.running) AS went_dormant
    FROM known k JOIN range(1, 2000) g(age) ON g.age <= k.length
    GROUP BY 1, 2, 3
)
SELECT geo_region_id, start, age, at_risk, went_dormant,
       product(1 - went_dormant / at_risk) OVER (PARTITION BY geo_region_id, start ORDER BY age) AS survival
FROM ages WHERE at_risk > 0
