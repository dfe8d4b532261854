SELECT p.name, p.surname,
       count(*) FILTER (WHERE a.churn = 1) AS churned_accounts,
       count(*) AS accounts
FROM customer_info p
JOIN customer_churn_info a ON a.customer_id = p.cif
WHERE p.name IS NOT NULL AND p.surname IS NOT NULL
GROUP BY p.name, p.surname
HAVING count(*) FILTER (WHERE a.churn = 1) > 1
