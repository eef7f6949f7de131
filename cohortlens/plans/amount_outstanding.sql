-- Ledger balance before the snapshot month of each ordering customer (DuckDB dialect).
WITH mm AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
so AS (SELECT DISTINCT s.* FROM spot_orders s, mm WHERE s.order_date < mm.m)
SELECT l.customer_id, (SELECT m FROM mm) AS month_start_date, sum(l.amount)::DECIMAL(28,2) AS amount_outstanding
FROM ledger_entries l, mm
WHERE l.entry_date < mm.m AND l.customer_id IN (SELECT customer_id FROM so)
GROUP BY 1
