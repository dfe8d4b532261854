SELECT customer_id, sys_date, amount, credit_result, count(*) AS copies
FROM credit_request
GROUP BY customer_id, sys_date, amount, credit_result
HAVING count(*) > 1
