SELECT p.country, count(*) AS customers,
       count(*) FILTER (WHERE a.churn = 1) AS churned,
       count(*) FILTER (WHERE a.churn = 1) / count(*) AS churn_rate
FROM customer_churn_info a
JOIN customer_info p ON p.cif = a.customer_id
WHERE a.churn IN (0, 1)
GROUP BY p.country
