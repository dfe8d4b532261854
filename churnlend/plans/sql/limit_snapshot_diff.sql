WITH a AS (
    SELECT customer_id, credit_score, tenure, balance, products_number, credit_card, active_member,
           estimated_salary, churn,
           CASE WHEN offer IS NOT NULL AND coalesce(max_cre_amount, 0) <> offer THEN offer
                ELSE max_cre_amount END AS max_cre_amount
    FROM (SELECT *, CAST(CASE WHEN churn = 1 THEN 0
                              WHEN credit_score < 1000 THEN balance * 2
                              WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                              ELSE 0 END AS DECIMAL(14,3)) AS offer
          FROM customer_churn_info) t
), merged AS (
    SELECT coalesce(a.customer_id, f.customer_id) AS customer_id,
           CASE WHEN a.customer_id IS NOT NULL THEN a.credit_score ELSE f.credit_score END AS credit_score,
           CASE WHEN f.customer_id IS NOT NULL THEN f.balance ELSE a.balance END AS balance,
           CASE WHEN f.customer_id IS NOT NULL THEN f.churn ELSE a.churn END AS churn,
           a.max_cre_amount
    FROM a FULL OUTER JOIN updated_list f ON a.customer_id = f.customer_id
), b AS (
    SELECT customer_id,
           CASE WHEN offer IS NOT NULL AND coalesce(max_cre_amount, 0) <> offer THEN offer
                ELSE max_cre_amount END AS max_cre_amount
    FROM (SELECT *, CAST(CASE WHEN churn = 1 THEN 0
                              WHEN credit_score < 1000 THEN balance * 2
                              WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                              ELSE 0 END AS DECIMAL(14,3)) AS offer
          FROM merged) t
)
SELECT b.customer_id, a.max_cre_amount AS limit_before, b.max_cre_amount AS limit_after
FROM b LEFT JOIN a ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR a.max_cre_amount IS DISTINCT FROM b.max_cre_amount
