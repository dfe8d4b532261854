WITH activity AS (
    SELECT customer_id, count(DISTINCT request_id) AS applications, max(requested_at) AS last_requested_at
    FROM credit_applications WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT a.customer_id, p.name, p.surname, p.gender, p.age, p.country,
       a.credit_score, a.balance, a.churn,
       CASE WHEN a.credit_score < 500 AND a.churn = 1 AND a.balance < 2000 THEN 'denied' ELSE 'eligible' END AS status,
       CAST(CASE WHEN a.churn = 1 THEN 0
                 WHEN a.credit_score < 1000 THEN a.balance * 2
                 WHEN a.credit_score > 1000 AND a.balance > 2000 THEN a.balance * 5
                 ELSE 0 END AS DECIMAL(14,3)) AS offer,
       a.max_cre_amount,
       coalesce(x.applications, 0) AS applications,
       x.last_requested_at
FROM customer_churn_info a
LEFT JOIN customer_info p ON p.cif = a.customer_id
LEFT JOIN activity x ON x.customer_id = a.customer_id
