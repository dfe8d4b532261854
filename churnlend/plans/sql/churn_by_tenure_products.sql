SELECT tenure, products_number, count(*) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM customer_churn_info
WHERE churn IN (0, 1)
GROUP BY tenure, products_number
