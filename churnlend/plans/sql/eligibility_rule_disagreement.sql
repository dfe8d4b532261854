SELECT customer_id, credit_score, balance
FROM customer_churn_info
WHERE credit_score < 500 AND churn = 1 AND balance >= 200 AND balance < 2000
