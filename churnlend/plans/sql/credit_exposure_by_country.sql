SELECT p.country, count(*) AS accounts,
       CAST(coalesce(sum(a.max_cre_amount), 0) AS DECIMAL(24,3)) AS stored_limit,
       CAST(coalesce(sum(CASE WHEN a.churn = 1 THEN 0
                              WHEN a.credit_score < 1000 THEN a.balance * 2
                              WHEN a.credit_score > 1000 AND a.balance > 2000 THEN a.balance * 5
                              ELSE 0 END), 0) AS DECIMAL(24,3)) AS offered
FROM customer_churn_info a
LEFT JOIN customer_info p ON p.cif = a.customer_id
GROUP BY p.country
