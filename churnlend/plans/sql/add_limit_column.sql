SELECT customer_id, credit_score, tenure, balance, products_number, credit_card, active_member,
       estimated_salary, churn, CAST(max_cre_amount AS DECIMAL(14,3)) AS max_cre_amount
FROM customer_churn_info
