-- Acquisition KPIs without the months before regions 7 and 11 launched (DuckDB dialect).
-- requires: acquisition_kpis
SELECT * FROM acquisition_kpis
WHERE NOT (geo_region_id IN (7, 11) AND month < DATE '2021-06-01')
