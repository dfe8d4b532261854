SELECT CAST(date_trunc('month', sys_date) AS DATE) AS month,
       count(*) AS requests,
       count(*) FILTER (WHERE credit_result = 1) AS approved,
       count(*) FILTER (WHERE credit_result = 1) / count(*) AS approval_rate,
       CAST(sum(amount) FILTER (WHERE credit_result = 1) AS DECIMAL(20,2)) AS approved_amount
FROM credit_request
GROUP BY CAST(date_trunc('month', sys_date) AS DATE)
