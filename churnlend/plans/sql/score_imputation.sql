WITH rows AS (
    SELECT a.customer_id, a.credit_score, p.country, a.products_number
    FROM customer_churn_info a LEFT JOIN customer_info p ON p.cif = a.customer_id
), peers AS (
    SELECT country, products_number, quantile_disc(credit_score, 0.5) AS peer_median
    FROM rows WHERE credit_score IS NOT NULL GROUP BY country, products_number
), overall AS (
    SELECT quantile_disc(credit_score, 0.5) AS overall_median FROM rows WHERE credit_score IS NOT NULL
)
SELECT r.customer_id, r.credit_score,
       CAST(coalesce(r.credit_score, p.peer_median, o.overall_median) AS INTEGER) AS imputed_score,
       r.credit_score IS NULL AS imputed
FROM rows r
LEFT JOIN peers p ON p.country IS NOT DISTINCT FROM r.country
                 AND p.products_number IS NOT DISTINCT FROM r.products_number
CROSS JOIN overall o
