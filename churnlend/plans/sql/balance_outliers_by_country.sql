WITH rows AS (
    SELECT a.customer_id, p.country, a.balance, CAST(a.balance AS DOUBLE) AS x
    FROM customer_churn_info a JOIN customer_info p ON p.cif = a.customer_id
    WHERE a.balance IS NOT NULL
), stats AS (
    SELECT country, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd FROM rows GROUP BY country
)
SELECT r.customer_id, r.country, r.balance, (r.x - s.mean) / s.sd AS z
FROM rows r JOIN stats s ON s.country IS NOT DISTINCT FROM r.country
WHERE s.n >= 30 AND s.sd > 0 AND abs((r.x - s.mean) / s.sd) > 3
