SELECT DISTINCT request_id, customer_id, amount, requested_at, received_at FROM credit_applications
