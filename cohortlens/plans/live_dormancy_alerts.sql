WITH active AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, min(order_date) AS first_day
    FROM spot_orders GROUP BY 1, 2
),
gaps AS (
    SELECT customer_id, month, (month + INTERVAL 2 MONTH)::DATE AS due,
           lead(month) OVER w AS next_month, lead(first_day) OVER w AS next_day
    FROM active WINDOW w AS (PARTITION BY customer_id ORDER BY month)
)
SELECT customer_id, 'dormant' AS event, month AS last_active_month, due AS alert_date
FROM gaps WHERE due <= coalesce(next_month, (SELECT max(month) FROM active))
UNION ALL
SELECT customer_id, 'returned', month, next_day FROM gaps WHERE due <= next_month
