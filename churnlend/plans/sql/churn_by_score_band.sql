SELECT CAST(floor(credit_score / 100) * 100 AS INTEGER) AS score_band,
       count(*) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate,
       avg(CAST(balance AS DOUBLE)) AS avg_balance
FROM customer_churn_info
WHERE churn IN (0, 1)
GROUP BY CAST(floor(credit_score / 100) * 100 AS INTEGER)
