-- Where incremental loads resume (DuckDB dialect).
WITH x AS (
  SELECT 'spot_orders' AS source, max(order_date) AS max_date FROM spot_orders
  UNION ALL
  SELECT 'leads', max(sf_created_at::DATE) FROM leads
)
SELECT source, max_date, (max_date + INTERVAL 1 DAY)::DATE AS next_day,
       (date_trunc('month', max_date) + INTERVAL 1 MONTH)::DATE AS next_month
FROM x
