-- Reporting month and read windows for each order date as run date (DuckDB dialect).
WITH r AS (SELECT DISTINCT order_date AS run_date FROM spot_orders),
m AS (SELECT run_date, (date_trunc('month', run_date) - INTERVAL 1 MONTH)::DATE AS report_month FROM r)
SELECT run_date, report_month,
       (report_month - INTERVAL 3 MONTH)::DATE AS acq_start,
       (report_month - INTERVAL 4 MONTH)::DATE AS ret_start,
       last_day(report_month) AS window_end,
       report_month AS lead_start,
       (report_month + INTERVAL 1 MONTH)::DATE AS lead_end
FROM m
