-- Customer dimension with segment, region validity and name (DuckDB dialect).
SELECT c.id, c.geo_region_id,
       CASE c.frequency WHEN 4 THEN 'business' WHEN 5 THEN 'personal' ELSE 'others' END AS segment,
       coalesce(c.geo_region_id BETWEEN 0 AND 30, false) AS region_valid,
       g.name AS region_name
FROM customers c LEFT JOIN geo_regions g ON g.id = c.geo_region_id
