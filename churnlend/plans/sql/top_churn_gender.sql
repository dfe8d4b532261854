SELECT p.gender, count(*) AS churn_count
FROM customer_churn_info a
JOIN customer_info p ON p.cif = a.customer_id
WHERE a.churn = 1
GROUP BY p.gender
ORDER BY churn_count DESC, p.gender ASC NULLS LAST
LIMIT 1
