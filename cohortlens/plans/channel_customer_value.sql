WITH eligible AS (
    SELECT l.id AS lead_id, l.sf_created_at, d.id AS detail_id
    FROM leads l JOIN lead_details d ON d.lead_spot_id = l.id
    WHERE l.type = 'Sf::Lead::Spot' AND l.object_type = 1 AND d.lead_source <> 'Secondary Data'
),
links AS (
    SELECT e.lead_id, e.sf_created_at, p.customer_id
    FROM eligible e JOIN lead_phones p ON p.detail_id = e.detail_id
    UNION
    SELECT e.lead_id, e.sf_created_at, c.customer_id
    FROM eligible e JOIN lead_phones p ON p.detail_id = e.detail_id JOIN customer_phones c ON c.number = p.number
),
credited AS (
    SELECT f.customer_id, f.first_order_date, (
        SELECT k.lead_id FROM links k
        WHERE k.customer_id = f.customer_id AND f.first_order_date - k.sf_created_at::DATE BETWEEN 0 AND 90
        ORDER BY k.sf_created_at DESC, k.lead_id DESC LIMIT 1) AS lead_id
    FROM first_orders f
),
channels AS (
    SELECT DISTINCT c.customer_id, c.first_order_date, CASE
        WHEN c.lead_id IS NULL THEN 'none' WHEN a.attribution = 5 THEN 'FOS'
        WHEN a.attribution = 3 THEN 'attribution_paid' WHEN a.attribution = 7 THEN 'attribution_referrer'
        ELSE 'attribution_organic' END AS channel
    FROM credited c LEFT JOIN lead_attributions a ON a.lead_id = c.lead_id
),
trips AS (SELECT DISTINCT order_id, customer_id, order_date, travel_fare FROM spot_orders)
SELECT date_trunc('month', c.first_order_date)::DATE AS month, c.channel, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT t.order_id) AS orders, coalesce(sum(t.travel_fare), 0)::DOUBLE AS fare_value
FROM channels c
LEFT JOIN trips t ON t.customer_id = c.customer_id AND t.order_date - c.first_order_date BETWEEN 0 AND 89
GROUP BY ALL
