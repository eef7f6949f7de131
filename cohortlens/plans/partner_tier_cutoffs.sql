-- Exact interpolated percentile cutoffs per month, region and measure (DuckDB dialect).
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
),
cuts AS (
  SELECT month_start, geo_region_id, measure, count(*)::BIGINT AS n_values,
         quantile_cont(v, [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]) AS q
  FROM (
    SELECT month_start, geo_region_id, 'net_earnings' AS measure, net_partner_earning AS v FROM e
    UNION ALL SELECT month_start, geo_region_id, 'revenue', fare FROM e
  ) WHERE v IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT month_start, geo_region_id, measure, n_values,
  q[1] AS p10, q[2] AS p20, q[3] AS p25, q[4] AS p30, q[5] AS p40, q[6] AS p50, q[7] AS p60,
  q[8] AS p70, q[9] AS p75, q[10] AS p80, q[11] AS p90
FROM cuts
