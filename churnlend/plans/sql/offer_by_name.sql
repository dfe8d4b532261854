WITH names AS (
    SELECT DISTINCT name, surname FROM customer_info WHERE name IS NOT NULL AND surname IS NOT NULL
), matches AS (
    SELECT p.name, p.surname, count(*) AS n,
           min(a.credit_score) AS credit_score, min(a.balance) AS balance
    FROM customer_info p
    JOIN customer_churn_info a ON a.customer_id = p.cif
    WHERE a.churn = 1 AND p.name IS NOT NULL AND p.surname IS NOT NULL
    GROUP BY p.name, p.surname
)
SELECT n.name, n.surname,
       CAST(CASE WHEN m.n IS NULL THEN 0
                 WHEN m.n > 1 THEN NULL
                 WHEN m.credit_score < 1000 THEN m.balance * 1.5
                 WHEN m.credit_score > 1000 AND m.balance > 2000 THEN m.balance * 2.5
                 ELSE NULL END AS DECIMAL(14,3)) AS offer,
       CASE WHEN m.n IS NULL THEN 'not_found'
            WHEN m.n > 1 THEN 'ambiguous'
            WHEN m.credit_score < 1000 THEN 'ok'
            WHEN m.credit_score > 1000 AND m.balance > 2000 THEN 'ok'
            ELSE 'no_rule' END AS status
FROM names n
LEFT JOIN matches m ON m.name = n.name AND m.surname = n.surname
