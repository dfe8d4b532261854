SELECT p.cif, p.name, p.surname, p.country
FROM customer_info p
WHERE NOT EXISTS (SELECT 1 FROM customer_churn_info a WHERE a.customer_id = p.cif)
