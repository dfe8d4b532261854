WITH offers AS (
    SELECT customer_id, credit_score,
           CAST(CASE WHEN churn = 1 THEN 0
                     WHEN credit_score < 1000 THEN balance * 2
                     WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                     ELSE 0 END AS DECIMAL(14,3)) AS offer
    FROM customer_churn_info
), thousandths AS (
    SELECT *, CAST(offer * 1000 AS HUGEINT) AS o FROM offers WHERE offer > 0
), scores AS (
    SELECT credit_score, CAST(sum(o) AS HUGEINT) AS total,
           CAST(sum(sum(o)) OVER (ORDER BY credit_score DESC) AS HUGEINT) AS served,
           CAST(sum(sum(o)) OVER () AS HUGEINT) // 2 AS budget
    FROM thousandths GROUP BY credit_score
)
SELECT customer_id, credit_score, offer,
       CAST(CASE WHEN served <= budget THEN o
                 WHEN served - total < budget THEN o * (budget - (served - total)) // total
                 ELSE 0 END / 1000.0 AS DECIMAL(14,3)) AS granted
FROM thousandths JOIN scores USING (credit_score)
