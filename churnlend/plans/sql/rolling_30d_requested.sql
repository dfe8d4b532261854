WITH apps AS (
    SELECT DISTINCT * FROM credit_applications
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
), windowed AS (
    SELECT request_id, customer_id, requested_at,
           count(*) OVER upto AS n_upto, count(*) OVER edge AS n_edge,
           count(amount) OVER upto AS nn_upto, count(amount) OVER edge AS nn_edge,
           coalesce(sum(amount) OVER upto, 0) AS amt_upto, coalesce(sum(amount) OVER edge, 0) AS amt_edge
    FROM apps
    WINDOW upto AS (PARTITION BY customer_id ORDER BY requested_at
                    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW),
           edge AS (PARTITION BY customer_id ORDER BY requested_at
                    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 30 DAYS PRECEDING)
)
SELECT request_id, customer_id, requested_at,
       n_upto - n_edge AS applications_30d,
       CASE WHEN nn_upto - nn_edge > 0 THEN CAST(amt_upto - amt_edge AS DECIMAL(24,2)) END AS amount_30d
FROM windowed
