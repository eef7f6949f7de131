-- requires: partner_tiers
WITH placed AS (
    SELECT DISTINCT driver_id, month_start, geo_region_id, earnings_decile AS decile
    FROM partner_tiers WHERE driver_id IS NOT NULL
),
sizes AS (
    SELECT month_start, geo_region_id, decile, count(DISTINCT driver_id) AS from_partners
    FROM placed GROUP BY ALL
)
SELECT b.month_start, b.geo_region_id, a.decile AS from_decile, b.decile AS to_decile,
       count(DISTINCT a.driver_id) AS partners, any_value(s.from_partners) AS from_partners,
       count(DISTINCT a.driver_id) / any_value(s.from_partners) AS share
FROM placed a
JOIN placed b ON a.driver_id = b.driver_id AND a.geo_region_id = b.geo_region_id
    AND b.month_start = (a.month_start + INTERVAL 1 MONTH)::DATE
JOIN sizes s ON s.month_start = a.month_start AND s.geo_region_id = a.geo_region_id AND s.decile = a.decile
GROUP BY b.month_start, b.geo_region_id, a.decile, b.decile
