WITH apps AS (
    SELECT DISTINCT * FROM credit_applications
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
), ordered AS (
    SELECT request_id, customer_id, requested_at,
           lag(request_id) OVER w AS prev_request_id,
           lag(requested_at) OVER w AS prev_requested_at
    FROM apps
    WINDOW w AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
)
SELECT request_id, customer_id, requested_at, prev_request_id,
       (epoch_us(requested_at) - epoch_us(prev_requested_at)) // 1000000 AS gap_seconds
FROM ordered
