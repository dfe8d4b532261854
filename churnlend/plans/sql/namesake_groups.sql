WITH keyed AS (
    SELECT cif, lower(trim(name)) || ' ' || lower(trim(surname)) AS name_key
    FROM customer_info WHERE name IS NOT NULL AND surname IS NOT NULL
)
SELECT k.name_key, count(*) AS profiles, count(a.customer_id) AS churned
FROM keyed k
LEFT JOIN customer_churn_info a ON a.customer_id = k.cif AND a.churn = 1
GROUP BY k.name_key
HAVING count(*) > 1
