SELECT customer_id, sys_date, amount, credit_result FROM credit_request
