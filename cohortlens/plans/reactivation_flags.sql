-- Reactivation flags: previous active month by lookup, gap in calendar months (DuckDB dialect).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM spot_orders),
cm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders FROM o GROUP BY 1, 2),
p AS (
  SELECT a.customer_id, a.month, a.orders,
         (SELECT max(b.month) FROM cm b WHERE b.customer_id = a.customer_id AND b.month < a.month) AS prev_month
  FROM cm a
),
g AS (
  SELECT *, ((year(month) * 12 + month(month)) - (year(prev_month) * 12 + month(prev_month)))::INTEGER AS gap_months FROM p
)
SELECT customer_id, month, orders, prev_month, gap_months, coalesce(gap_months >= 2, false) AS reactivated,
       CASE WHEN gap_months = 2 THEN 'g30_l60' WHEN gap_months = 3 THEN 'g60_l90'
            WHEN gap_months = 4 THEN 'g90_l120' WHEN gap_months >= 5 THEN 'g120' END AS band
FROM g
