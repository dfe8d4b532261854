WITH counts AS (
    SELECT p.country, count(a.customer_id) AS count_of_churn
    FROM customer_churn_info a
    JOIN customer_info p ON p.cif = a.customer_id
    WHERE a.churn = 1
    GROUP BY p.country
), ranked AS (
    SELECT *, rank() OVER (ORDER BY count_of_churn DESC) AS country_rank FROM counts
)
SELECT count_of_churn, country FROM ranked WHERE country_rank <= 10
