WITH apps AS (SELECT DISTINCT * FROM credit_applications),
joined AS (
    SELECT p.*, a.customer_id AS account_id, a.credit_score, a.churn, a.balance
    FROM apps p LEFT JOIN customer_churn_info a ON a.customer_id = p.customer_id
), decided AS (
    SELECT *,
           CASE WHEN account_id IS NULL THEN 'not_found'
                WHEN amount IS NOT NULL AND abs(amount) > 99999999.99 THEN 'bad_amount'
                ELSE 'ok' END AS status,
           CASE WHEN credit_score < 500 AND churn = 1 AND balance < 200 THEN 0 ELSE 1 END AS rule_result
    FROM joined
)
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month,
       count(*) FILTER (WHERE status = 'ok' AND rule_result = 1) AS approved,
       count(*) FILTER (WHERE status = 'ok' AND rule_result = 0) AS refused,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       count(*) FILTER (WHERE status = 'bad_amount') AS bad_amount,
       CAST(sum(amount) FILTER (WHERE status = 'ok' AND rule_result = 1) AS DECIMAL(24,2)) AS approved_amount
FROM decided
GROUP BY CAST(date_trunc('month', requested_at) AS DATE)
