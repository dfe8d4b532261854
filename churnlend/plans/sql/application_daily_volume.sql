WITH apps AS (SELECT DISTINCT * FROM credit_applications)
SELECT CAST(requested_at AS DATE) AS day, count(*) AS applications,
       count(DISTINCT customer_id) AS applicants,
       CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount
FROM apps
GROUP BY CAST(requested_at AS DATE)
