WITH gender AS (
    SELECT p.gender, count(*) AS churn_count
    FROM customer_churn_info a JOIN customer_info p ON p.cif = a.customer_id
    WHERE a.churn = 1
    GROUP BY p.gender
    ORDER BY churn_count DESC, p.gender ASC NULLS LAST
    LIMIT 1
), salary AS (
    SELECT customer_id, estimated_salary FROM (
        SELECT customer_id, estimated_salary,
               dense_rank() OVER (ORDER BY estimated_salary ASC NULLS LAST) AS r
        FROM customer_churn_info WHERE churn = 0) t
    WHERE r BETWEEN 2 AND 4
), country AS (
    SELECT count_of_churn, country FROM (
        SELECT p.country, count(a.customer_id) AS count_of_churn,
               rank() OVER (ORDER BY count(a.customer_id) DESC) AS r
        FROM customer_churn_info a JOIN customer_info p ON p.cif = a.customer_id
        WHERE a.churn = 1 GROUP BY p.country) t
    WHERE r <= 10
), balance AS (
    SELECT customer_id, balance FROM (
        SELECT customer_id, balance, dense_rank() OVER (ORDER BY balance DESC NULLS FIRST) AS r
        FROM customer_churn_info WHERE churn = 1) t
    WHERE r <= 10
), fmt AS (
    SELECT 1 AS dummy
)
SELECT 'gender' AS report, 'Gender: ' || coalesce(gender, '') || ' Count: ' || CAST(churn_count AS VARCHAR) AS line FROM gender
UNION ALL
SELECT 'salary', 'Customer_id : ' || CAST(customer_id AS VARCHAR) FROM salary
UNION ALL
SELECT 'salary', 'Salary: ' || coalesce(regexp_replace(regexp_replace(regexp_replace(
       CAST(estimated_salary AS VARCHAR), '\.?0+$', ''), '^(-?)0\.', '\1.'), '^-?$', '0'), '') FROM salary
UNION ALL
SELECT 'country', CAST(count_of_churn AS VARCHAR) FROM country
UNION ALL
SELECT 'country', coalesce(country, '') FROM country
UNION ALL
SELECT 'balance', ' Customer: ' || CAST(customer_id AS VARCHAR) || ' Balance: ' ||
       coalesce(regexp_replace(regexp_replace(regexp_replace(
       CAST(balance AS VARCHAR), '\.?0+$', ''), '^(-?)0\.', '\1.'), '^-?$', '0'), '') FROM balance
