WITH apps AS (SELECT DISTINCT * FROM credit_applications),
totals AS (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount
    FROM apps
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id
), ranked AS (
    SELECT *, rank() OVER (ORDER BY total_amount DESC) AS amount_rank FROM totals
)
SELECT customer_id, total_amount, CAST(amount_rank AS INTEGER) AS amount_rank
FROM ranked WHERE amount_rank <= 10
