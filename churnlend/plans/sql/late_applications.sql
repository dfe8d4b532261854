WITH apps AS (SELECT DISTINCT * FROM credit_applications)
SELECT request_id, customer_id, requested_at, received_at,
       epoch_us(received_at) - epoch_us(requested_at) AS delay_us
FROM apps
WHERE requested_at IS NOT NULL AND epoch_us(received_at) - epoch_us(requested_at) > 3600000000
