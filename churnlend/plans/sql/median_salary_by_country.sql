SELECT p.country, a.churn, count(*) AS customers,
       CAST(median(CAST(a.estimated_salary AS DOUBLE)) AS DOUBLE) AS median_salary
FROM customer_churn_info a
JOIN customer_info p ON p.cif = a.customer_id
WHERE a.churn IN (0, 1) AND a.estimated_salary IS NOT NULL
GROUP BY p.country, a.churn
