WITH per AS (
    SELECT customer_id, count(*) AS requests,
           count(*) FILTER (WHERE credit_result = 0) AS refused,
           min(sys_date) AS first_request, max(sys_date) AS last_request
    FROM credit_request GROUP BY customer_id
)
SELECT p.customer_id, p.requests, p.refused, p.first_request, p.last_request,
       (SELECT min(r.credit_result) FROM credit_request r
        WHERE r.customer_id = p.customer_id AND r.sys_date = p.last_request) AS last_result
FROM per p
