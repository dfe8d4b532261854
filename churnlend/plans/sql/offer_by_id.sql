WITH ids AS (
    SELECT DISTINCT customer_id FROM credit_applications WHERE customer_id IS NOT NULL
)
SELECT i.customer_id,
       CAST(CASE WHEN a.customer_id IS NULL THEN 0
                 WHEN a.churn = 1 THEN 0
                 WHEN a.credit_score < 1000 THEN a.balance * 2
                 WHEN a.credit_score > 1000 AND a.balance > 2000 THEN a.balance * 5
                 ELSE 0 END AS DECIMAL(14,3)) AS offer
FROM ids i
LEFT JOIN customer_churn_info a ON a.customer_id = i.customer_id
