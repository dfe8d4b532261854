WITH offered AS (
    SELECT *,
           CAST(CASE WHEN churn = 1 THEN 0
                     WHEN credit_score < 1000 THEN balance * 2
                     WHEN credit_score > 1000 AND balance > 2000 THEN balance * 5
                     ELSE 0 END AS DECIMAL(14,3)) AS offer
    FROM customer_churn_info
)
SELECT customer_id, credit_score, tenure, balance, products_number, credit_card, active_member,
       estimated_salary, churn,
       CASE WHEN offer IS NOT NULL AND coalesce(max_cre_amount, 0) <> offer THEN offer
            ELSE max_cre_amount END AS max_cre_amount,
       '2027-01' AS run_month
FROM offered
