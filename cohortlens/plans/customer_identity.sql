WITH RECURSIVE accounts AS (
    SELECT customer_id FROM customer_phones WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id FROM first_orders WHERE customer_id IS NOT NULL
),
shared AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM customer_phones a JOIN customer_phones b ON a.number = b.number AND a.number <> '' AND a.customer_id <> b.customer_id
),
reached AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT r.customer_id, s.b FROM reached r JOIN shared s ON s.a = r.other
),
users AS (
    SELECT r.customer_id, min(r.other) AS user_id, count(DISTINCT r.other) AS accounts,
           min(f.first_order_date) AS user_first_order_date,
           min({'day': f.first_order_date, 'id': f.customer_id}) FILTER (WHERE f.first_order_date IS NOT NULL) AS earliest
    FROM reached r LEFT JOIN first_orders f ON f.customer_id = r.other
    GROUP BY r.customer_id
)
SELECT customer_id, user_id, accounts, user_first_order_date, coalesce(earliest.id = customer_id, false) AS new_user
FROM users
