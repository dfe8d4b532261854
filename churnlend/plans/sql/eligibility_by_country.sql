WITH ids AS (
    SELECT DISTINCT customer_id FROM credit_applications WHERE customer_id IS NOT NULL
),
status AS (
    SELECT i.customer_id,
           CASE WHEN a.customer_id IS NULL THEN 'not_found'
                WHEN a.credit_score < 500 AND a.churn = 1 AND a.balance < 2000 THEN 'denied'
                ELSE 'eligible' END AS status
    FROM ids i
    LEFT JOIN customer_churn_info a ON a.customer_id = i.customer_id
)
SELECT p.country,
       count(*) AS applicants,
       count(*) FILTER (WHERE s.status = 'eligible') AS eligible,
       count(*) FILTER (WHERE s.status = 'denied') AS denied,
       count(*) FILTER (WHERE s.status = 'not_found') AS not_found
FROM status s
LEFT JOIN customer_info p ON p.cif = s.customer_id
GROUP BY p.country
