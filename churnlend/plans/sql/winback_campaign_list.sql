WITH matches AS (
    SELECT p.name, p.surname, count(*) AS n,
           min(a.credit_score) AS credit_score, min(a.balance) AS balance
    FROM customer_info p
    JOIN customer_churn_info a ON a.customer_id = p.cif
    WHERE a.churn = 1 AND p.name IS NOT NULL AND p.surname IS NOT NULL
    GROUP BY p.name, p.surname
), offers AS (
    SELECT name, surname,
           CAST(CASE WHEN credit_score < 1000 THEN balance * 1.5
                     WHEN credit_score > 1000 AND balance > 2000 THEN balance * 2.5 END AS DECIMAL(14,3)) AS offer
    FROM matches WHERE n = 1
)
SELECT a.customer_id, p.name, p.surname, p.country, o.offer
FROM customer_churn_info a
JOIN customer_info p ON p.cif = a.customer_id
JOIN offers o ON o.name = p.name AND o.surname = p.surname
WHERE a.churn = 1
  AND NOT coalesce(a.credit_score < 500 AND a.balance < 2000, false)
  AND o.offer > 0
