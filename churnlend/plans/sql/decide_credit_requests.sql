WITH apps AS (SELECT DISTINCT * FROM credit_applications),
joined AS (
    SELECT p.*, a.customer_id AS account_id, a.credit_score, a.churn, a.balance
    FROM apps p
    LEFT JOIN customer_churn_info a ON a.customer_id = p.customer_id
),
statused AS (
    SELECT *,
           CASE WHEN account_id IS NULL THEN 'not_found'
                WHEN amount IS NOT NULL AND abs(amount) > 99999999.99 THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM joined
)
SELECT request_id, customer_id, amount, requested_at,
       CASE WHEN status = 'ok' THEN
            CASE WHEN credit_score < 500 AND churn = 1 AND balance < 200 THEN 0 ELSE 1 END
       END AS credit_result,
       status
FROM statused
