SELECT coalesce(a.customer_id, f.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NOT NULL THEN a.credit_score ELSE f.credit_score END AS credit_score,
       CASE WHEN a.customer_id IS NOT NULL THEN a.tenure ELSE f.tenure END AS tenure,
       CASE WHEN f.customer_id IS NOT NULL THEN f.balance ELSE a.balance END AS balance,
       CASE WHEN a.customer_id IS NOT NULL THEN a.products_number ELSE f.products_number END AS products_number,
       CASE WHEN a.customer_id IS NOT NULL THEN a.credit_card ELSE f.credit_card END AS credit_card,
       CASE WHEN a.customer_id IS NOT NULL THEN a.active_member ELSE f.active_member END AS active_member,
       CASE WHEN a.customer_id IS NOT NULL THEN a.estimated_salary ELSE f.estimated_salary END AS estimated_salary,
       CASE WHEN f.customer_id IS NOT NULL THEN f.churn ELSE a.churn END AS churn,
       a.max_cre_amount,
       CASE WHEN a.customer_id IS NOT NULL AND f.customer_id IS NOT NULL THEN 'updated'
            WHEN f.customer_id IS NOT NULL THEN 'inserted'
            ELSE 'kept' END AS action
FROM customer_churn_info a
FULL OUTER JOIN updated_list f ON a.customer_id = f.customer_id
