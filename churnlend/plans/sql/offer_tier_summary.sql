WITH tiered AS (
    SELECT CASE WHEN churn = 1 THEN 'churned'
                WHEN credit_score < 1000 THEN 'low_score'
                WHEN credit_score > 1000 AND balance > 2000 THEN 'high_score'
                ELSE 'none' END AS tier,
           CASE WHEN churn = 1 THEN 0
                WHEN credit_score < 1000 THEN balance * 2
                WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                ELSE 0 END AS offer
    FROM customer_churn_info
)
SELECT tier, count(*) AS accounts,
       CAST(coalesce(sum(offer), 0) AS DECIMAL(24,3)) AS offered,
       count(*) FILTER (WHERE offer IS NULL) AS null_offers
FROM tiered
GROUP BY tier
