WITH apps AS (
    SELECT DISTINCT * FROM credit_applications
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
), windowed AS (
    SELECT customer_id, requested_at,
           count(*) OVER ahead - count(*) OVER edge AS in_30d
    FROM apps
    WINDOW ahead AS (PARTITION BY customer_id ORDER BY requested_at
                     RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAYS FOLLOWING),
           edge AS (PARTITION BY customer_id ORDER BY requested_at
                    RANGE BETWEEN INTERVAL 30 DAYS FOLLOWING AND INTERVAL 30 DAYS FOLLOWING)
), best AS (
    SELECT customer_id, max(in_30d) AS max_in_30d FROM windowed GROUP BY customer_id
)
SELECT b.customer_id, b.max_in_30d, min(w.requested_at) AS window_start
FROM best b JOIN windowed w ON w.customer_id = b.customer_id AND w.in_30d = b.max_in_30d
WHERE b.max_in_30d >= 3
GROUP BY b.customer_id, b.max_in_30d
