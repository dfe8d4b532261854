WITH decided AS (
    SELECT DISTINCT p.*,
           CASE WHEN a.credit_score < 500 AND a.churn = 1 AND a.balance < 200 THEN 0 ELSE 1 END AS credit_result
    FROM credit_applications p JOIN customer_churn_info a ON a.customer_id = p.customer_id
    WHERE p.amount IS NULL OR abs(p.amount) <= 99999999.99
), limits AS (
    SELECT customer_id, max_cre_amount,
           CAST(CASE WHEN churn = 1 THEN 0
                     WHEN credit_score < 1000 THEN balance * 2
                     WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                     ELSE 0 END AS DECIMAL(14,3)) AS offer
    FROM customer_churn_info
), ordered AS (
    SELECT customer_id, request_id, date_trunc('second', coalesce(requested_at, received_at)) AS sys_date, coalesce(amount, 0) AS amount
    FROM decided WHERE credit_result = 1
), running AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY sys_date, request_id ROWS UNBOUNDED PRECEDING) AS so_far,
           sum(amount) OVER (PARTITION BY customer_id) AS approved_total
    FROM ordered
)
SELECT r.customer_id, coalesce(l.offer, l.max_cre_amount, 0) AS credit_limit, r.approved_total, r.request_id, r.sys_date AS over_since
FROM running r JOIN limits l ON l.customer_id = r.customer_id
WHERE r.so_far > coalesce(l.offer, l.max_cre_amount, 0)
QUALIFY row_number() OVER (PARTITION BY r.customer_id ORDER BY r.sys_date, r.request_id) = 1
