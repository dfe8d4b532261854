WITH ranked AS (
    SELECT p.country, a.customer_id, a.balance,
           rank() OVER (PARTITION BY p.country ORDER BY a.balance DESC) AS balance_rank
    FROM customer_churn_info a
    JOIN customer_info p ON p.cif = a.customer_id
    WHERE a.churn = 1 AND a.balance IS NOT NULL
)
SELECT country, customer_id, balance, CAST(balance_rank AS INTEGER) AS balance_rank
FROM ranked WHERE balance_rank <= 3
