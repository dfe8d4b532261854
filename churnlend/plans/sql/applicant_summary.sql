WITH apps AS (SELECT DISTINCT * FROM credit_applications)
SELECT customer_id, count(*) AS applications,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount, max(amount) AS max_amount
FROM apps
WHERE customer_id IS NOT NULL
GROUP BY customer_id
