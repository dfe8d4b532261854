WITH apps AS (
    SELECT DISTINCT request_id, customer_id, requested_at FROM credit_applications
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
), counted AS (
    SELECT *, date_trunc('second', requested_at) AS at,
           row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS i
    FROM apps
), crowded AS (
    SELECT a.customer_id, a.i, b.at AS first_at, a.at AS raised_at
    FROM counted a JOIN counted b ON b.customer_id = a.customer_id AND b.i = a.i - 4 AND a.at - b.at < INTERVAL 1 HOUR
)
SELECT customer_id, first_at, raised_at FROM crowded c
WHERE NOT EXISTS (FROM crowded e WHERE e.customer_id = c.customer_id AND e.i = c.i - 1)
  AND date_trunc('hour', raised_at) + INTERVAL 2 HOUR <= (SELECT max(requested_at) FROM apps)
