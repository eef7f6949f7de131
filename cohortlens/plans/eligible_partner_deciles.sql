-- Partners per earnings decile and eligibility, per month and region (DuckDB dialect).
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
),
t AS (
  SELECT e.driver_id, e.month_start, e.geo_region_id, e.eligible::INTEGER AS eligible, e.net_partner_earning,
    CASE WHEN e.net_partner_earning > ce.q[11] THEN 1 WHEN e.net_partner_earning > ce.q[10] THEN 2
         WHEN e.net_partner_earning > ce.q[8] THEN 3 WHEN e.net_partner_earning > ce.q[7] THEN 4
         WHEN e.net_partner_earning > ce.q[6] THEN 5 WHEN e.net_partner_earning > ce.q[5] THEN 6
         WHEN e.net_partner_earning > ce.q[4] THEN 7 WHEN e.net_partner_earning > ce.q[2] THEN 8
         WHEN e.net_partner_earning > ce.q[1] THEN 9 ELSE 10 END AS ed,
    CASE WHEN e.fare > cr.q[11] THEN 1 WHEN e.fare > cr.q[10] THEN 2
         WHEN e.fare > cr.q[8] THEN 3 WHEN e.fare > cr.q[7] THEN 4
         WHEN e.fare > cr.q[6] THEN 5 WHEN e.fare > cr.q[5] THEN 6
         WHEN e.fare > cr.q[4] THEN 7 WHEN e.fare > cr.q[2] THEN 8
         WHEN e.fare > cr.q[1] THEN 9 ELSE 10 END AS rd,
    CASE WHEN e.fare > cr.q[9] THEN 'Q4' WHEN e.fare > cr.q[6] THEN 'Q3' WHEN e.fare > cr.q[3] THEN 'Q2' ELSE 'Q1' END AS rq
  FROM e
  LEFT JOIN cuts ce ON ce.month_start = e.month_start AND ce.geo_region_id = e.geo_region_id AND ce.measure = 'net_earnings'
  LEFT JOIN cuts cr ON cr.month_start = e.month_start AND cr.geo_region_id = e.geo_region_id AND cr.measure = 'revenue'
)
SELECT month_start, geo_region_id, ed::INTEGER AS earnings_decile, eligible, count(*)::BIGINT AS partners,
       sum(net_partner_earning) AS total_net
FROM t GROUP BY 1, 2, 3, 4
