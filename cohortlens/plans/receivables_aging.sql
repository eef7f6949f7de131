WITH snapshot AS (SELECT (date_trunc('month', max(order_date)) + INTERVAL 1 MONTH)::DATE AS m FROM spot_orders),
entries AS (SELECT l.*, s.m, s.m - entry_date AS age FROM ledger_entries l, snapshot s WHERE entry_date < s.m AND amount IS NOT NULL),
credits AS (SELECT customer_id, m, coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS credit,
                   coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS charges FROM entries GROUP BY 1, 2),
open AS (
    SELECT e.customer_id, e.age, greatest(0, least(e.amount, sum(e.amount) OVER w - c.credit)) AS due
    FROM entries e JOIN credits c USING (customer_id) WHERE e.amount > 0
    WINDOW w AS (PARTITION BY e.customer_id ORDER BY e.entry_date, e.entry_id ROWS UNBOUNDED PRECEDING)
)
SELECT c.customer_id, c.m AS month_start_date,
       coalesce(sum(due) FILTER (WHERE age <= 30), 0) AS due_30,
       coalesce(sum(due) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS due_60,
       coalesce(sum(due) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS due_90,
       coalesce(sum(due) FILTER (WHERE age > 90), 0) AS due_older,
       greatest(0, c.credit - c.charges) AS unused_credit
FROM credits c LEFT JOIN open o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.m, c.credit, c.charges
