-- Normalised partner id, eligibility and net earnings per partner-month (DuckDB dialect).
WITH d AS (SELECT DISTINCT * FROM partner_months),
c AS (
  SELECT CASE WHEN isnan(driver_id) THEN NULL ELSE driver_id END AS driver_id, month_start, geo_region_id,
         CASE WHEN isnan(total_travel_fare) THEN NULL ELSE total_travel_fare END AS fare,
         CASE WHEN isnan(total_commission) THEN NULL ELSE total_commission END AS commission,
         CASE WHEN isnan(incentives) THEN NULL ELSE incentives END AS incentives,
         CASE WHEN isnan(percent_rejection) THEN NULL ELSE percent_rejection END AS rej
  FROM d
),
e AS (
  SELECT TRY_CAST(trunc(driver_id) AS BIGINT) AS driver_id, month_start, geo_region_id,
         CASE WHEN month_start < DATE '2017-01-01' THEN 1 WHEN rej <= 10 THEN 1 ELSE 0 END AS eligible,
         fare - commission + incentives AS net_partner_earning, fare
  FROM c
)
SELECT driver_id, month_start, geo_region_id, eligible::INTEGER AS eligible, net_partner_earning FROM e
