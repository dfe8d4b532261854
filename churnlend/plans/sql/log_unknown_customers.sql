SELECT r.customer_id, count(*) AS log_rows
FROM credit_request r
WHERE NOT EXISTS (SELECT 1 FROM customer_churn_info a WHERE a.customer_id = r.customer_id)
GROUP BY r.customer_id
