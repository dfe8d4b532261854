SELECT a.customer_id, a.churn, a.balance
FROM customer_churn_info a
WHERE NOT EXISTS (SELECT 1 FROM customer_info p WHERE p.cif = a.customer_id)
