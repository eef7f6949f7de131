WITH eligible AS (
    SELECT l.id AS lead_id, l.sf_created_at::DATE AS lead_date, d.id AS detail_id, coalesce(g.id, 20) AS region
    FROM leads l
    JOIN lead_details d ON d.lead_spot_id = l.id
    LEFT JOIN geo_regions g ON g.name = d.geo_region_curated
    WHERE l.type = 'Sf::Lead::Spot' AND l.object_type = 1 AND d.lead_source <> 'Secondary Data'
),
links AS (
    SELECT e.lead_id, e.lead_date, p.customer_id
    FROM eligible e JOIN lead_phones p ON p.detail_id = e.detail_id WHERE p.customer_id IS NOT NULL
    UNION
    SELECT e.lead_id, e.lead_date, c.customer_id
    FROM eligible e JOIN lead_phones p ON p.detail_id = e.detail_id JOIN customer_phones c ON c.number = p.number
),
outcome AS (
    SELECT k.lead_id, min(f.first_order_date - k.lead_date) FILTER (WHERE f.first_order_date >= k.lead_date) AS days
    FROM links k LEFT JOIN first_orders f ON f.customer_id = k.customer_id
    GROUP BY k.lead_id
),
cohorts AS (
    SELECT lead_id, date_trunc('month', lead_date)::DATE AS month, region FROM eligible
    UNION
    SELECT lead_id, date_trunc('month', lead_date)::DATE, 0 FROM eligible
)
SELECT c.month, c.region AS geo_region_id, count(*) AS leads, count(o.lead_id) AS linked_leads,
       count(*) FILTER (WHERE o.days <= 30) AS converted_30,
       count(*) FILTER (WHERE o.days <= 60) AS converted_60,
       count(*) FILTER (WHERE o.days <= 90) AS converted_90,
       count(*) FILTER (WHERE o.days <= 30) / count(*) AS share_30,
       count(*) FILTER (WHERE o.days <= 60) / count(*) AS share_60,
       count(*) FILTER (WHERE o.days <= 90) / count(*) AS share_90
FROM cohorts c LEFT JOIN outcome o ON o.lead_id = c.lead_id
GROUP BY c.month, c.region
