WITH scores(score_threshold) AS (VALUES (400), (450), (500), (550), (600), (650), (700)),
balances(balance_threshold) AS (VALUES (200), (500), (1000), (2000), (5000)),
grid AS (SELECT * FROM scores CROSS JOIN balances)
SELECT g.score_threshold, g.balance_threshold,
       count(a.customer_id) AS denied,
       CAST(coalesce(sum(a.balance), 0) AS DECIMAL(22,2)) AS denied_balance
FROM grid g
LEFT JOIN customer_churn_info a
       ON a.credit_score < g.score_threshold AND a.churn = 1 AND a.balance < g.balance_threshold
GROUP BY g.score_threshold, g.balance_threshold
