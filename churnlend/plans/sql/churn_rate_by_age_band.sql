SELECT CASE WHEN p.age IS NULL THEN 'unknown'
            WHEN p.age < 18 OR p.age > 100 THEN 'implausible'
            ELSE CAST(p.age // 10 * 10 AS VARCHAR) || '-' || CAST(p.age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       count(*) AS customers,
       count(*) FILTER (WHERE a.churn = 1) AS churned,
       count(*) FILTER (WHERE a.churn = 1) / count(*) AS churn_rate
FROM customer_churn_info a
JOIN customer_info p ON p.cif = a.customer_id
WHERE a.churn IN (0, 1)
GROUP BY 1
