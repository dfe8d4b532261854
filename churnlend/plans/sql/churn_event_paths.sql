WITH batches AS ({conform_account_batches}),
states AS (
    SELECT customer_id, NULL AS month, balance, credit_score, products_number, active_member FROM customer_churn_info
    UNION ALL
    SELECT customer_id, CAST(batch_id || '-01' AS DATE), balance, credit_score, products_number, active_member FROM batches
), compared AS (
    SELECT customer_id, month, balance - lag(balance) OVER w AS balance, credit_score - lag(credit_score) OVER w AS score,
           products_number - lag(products_number) OVER w AS products, active_member - lag(active_member) OVER w AS active
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY month NULLS FIRST)
), customers AS (
    SELECT a.customer_id, min(CAST(b.batch_id || '-01' AS DATE)) AS gone
    FROM customer_churn_info a LEFT JOIN batches b ON b.customer_id = a.customer_id AND b.churn = 1
    WHERE a.churn = 0 GROUP BY a.customer_id
), found AS (
    SELECT customer_id, month, 'balance down' AS event FROM compared WHERE balance < 0
    UNION ALL SELECT customer_id, month, 'balance up' FROM compared WHERE balance > 0
    UNION ALL SELECT customer_id, month, 'score down' FROM compared WHERE score < 0
    UNION ALL SELECT customer_id, month, 'score up' FROM compared WHERE score > 0
    UNION ALL SELECT customer_id, month, 'products dropped' FROM compared WHERE products < 0
    UNION ALL SELECT customer_id, month, 'turned inactive' FROM compared WHERE active < 0
    UNION SELECT customer_id, CAST(date_trunc('month', requested_at) AS DATE), 'applied for credit' FROM credit_applications
), events AS (
    SELECT f.* FROM found f JOIN customers c USING (customer_id) WHERE month IS NOT NULL AND (gone IS NULL OR month < gone)
), paths AS (
    SELECT DISTINCT customer_id, event AS path FROM events
    UNION ALL
    SELECT DISTINCT a.customer_id, a.event || ' > ' || b.event
    FROM events a JOIN events b ON b.customer_id = a.customer_id AND b.month > a.month
    UNION ALL
    SELECT DISTINCT a.customer_id, a.event || ' > ' || b.event || ' > ' || c.event
    FROM events a JOIN events b ON b.customer_id = a.customer_id AND b.month > a.month
    JOIN events c ON c.customer_id = a.customer_id AND c.month > b.month
)
SELECT path, count(gone) AS churned, count(*) - count(gone) AS retained,
       count(gone) / count(*) / nullif((SELECT count(gone) / count(*) FROM customers), 0) AS lift
FROM paths JOIN customers USING (customer_id) GROUP BY path
