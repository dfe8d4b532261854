WITH apps AS (
    SELECT DISTINCT * FROM credit_applications
    WHERE requested_at IS NOT NULL
      AND epoch_us(received_at) - epoch_us(requested_at) <= 86400000000
)
SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS applications,
       count(DISTINCT customer_id) AS applicants
FROM apps
GROUP BY date_trunc('hour', requested_at)
