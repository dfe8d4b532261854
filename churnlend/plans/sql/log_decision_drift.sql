WITH judged AS (
    SELECT r.*,
           CASE WHEN a.customer_id IS NULL THEN NULL
                WHEN a.credit_score < 500 AND a.churn = 1 AND a.balance < 200 THEN 0
                ELSE 1 END AS current_result
    FROM credit_request r
    LEFT JOIN customer_churn_info a ON a.customer_id = r.customer_id
)
SELECT customer_id, sys_date, amount, credit_result, current_result
FROM judged
WHERE current_result IS NULL OR current_result <> credit_result
