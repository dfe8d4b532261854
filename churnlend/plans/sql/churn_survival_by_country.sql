WITH accounts AS ({sync_accounts_from_landing}),
spellings AS ({country_name_variants}),
counts AS (
    SELECT s.canonical AS country, a.tenure, count(*) AS customers, count(*) FILTER (a.churn = 1) AS churned
    FROM accounts a
    JOIN customer_info p ON p.cif = a.customer_id
    LEFT JOIN spellings s ON s.variant = p.country
    WHERE a.churn IN (0, 1) AND a.tenure IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT *, CAST(sum(customers) OVER (PARTITION BY country ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT country, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY country ORDER BY tenure) AS stay_rate
FROM risks
