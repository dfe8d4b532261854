WITH ranked AS (
    SELECT customer_id, estimated_salary,
           dense_rank() OVER (ORDER BY estimated_salary ASC NULLS LAST) AS salary_rank
    FROM customer_churn_info
    WHERE churn = 0
)
SELECT customer_id, estimated_salary FROM ranked WHERE salary_rank BETWEEN 2 AND 4
