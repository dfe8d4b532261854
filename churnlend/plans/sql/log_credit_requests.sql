WITH apps AS (SELECT DISTINCT * FROM credit_applications),
joined AS (
    SELECT p.*, a.customer_id AS account_id, a.credit_score, a.churn, a.balance
    FROM apps p
    LEFT JOIN customer_churn_info a ON a.customer_id = p.customer_id
)
SELECT customer_id,
       date_trunc('second', coalesce(requested_at, received_at)) AS sys_date,
       CAST(amount AS DECIMAL(10,2)) AS amount,
       CASE WHEN credit_score < 500 AND churn = 1 AND balance < 200 THEN 0 ELSE 1 END AS credit_result
FROM joined
WHERE account_id IS NOT NULL AND (amount IS NULL OR abs(amount) <= 99999999.99)
