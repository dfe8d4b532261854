WITH ranked AS (
    SELECT customer_id, balance,
           dense_rank() OVER (ORDER BY balance DESC NULLS FIRST) AS balance_rank
    FROM customer_churn_info
    WHERE churn = 1
)
SELECT customer_id, balance FROM ranked WHERE balance_rank <= 10
