WITH apps AS (
    SELECT DISTINCT * FROM credit_applications
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
      AND epoch_us(received_at) - epoch_us(requested_at) <= 86400000000
)
SELECT customer_id, date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS applications
FROM apps
GROUP BY customer_id, date_trunc('hour', requested_at)
HAVING count(*) >= 5
