WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *,
           CASE WHEN regexp_full_match(trim(customer_id), '-?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS cid,
           CASE WHEN regexp_full_match(trim(credit_score), '-?[0-9]+') THEN TRY_CAST(trim(credit_score) AS INTEGER) END AS v_credit_score,
           CASE WHEN regexp_full_match(trim(tenure), '-?[0-9]+') THEN TRY_CAST(trim(tenure) AS INTEGER) END AS v_tenure,
           CASE WHEN regexp_full_match(trim(balance), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(balance) AS DECIMAL(12,2)) END AS v_balance,
           CASE WHEN regexp_full_match(trim(products_number), '-?[0-9]+') THEN TRY_CAST(trim(products_number) AS INTEGER) END AS v_products_number,
           CASE WHEN regexp_full_match(trim(credit_card), '-?[0-9]+') THEN TRY_CAST(trim(credit_card) AS INTEGER) END AS v_credit_card,
           CASE WHEN regexp_full_match(trim(active_member), '-?[0-9]+') THEN TRY_CAST(trim(active_member) AS INTEGER) END AS v_active_member,
           CASE WHEN regexp_full_match(trim(estimated_salary), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(estimated_salary) AS DECIMAL(12,2)) END AS v_estimated_salary,
           CASE WHEN regexp_full_match(trim(churn), '-?[0-9]+') THEN TRY_CAST(trim(churn) AS INTEGER) END AS v_churn
    FROM account_landing
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, cid) AS key_lines FROM lines
), batches AS (
    SELECT cid AS customer_id, v_credit_score AS credit_score, v_tenure AS tenure, v_balance AS balance, v_products_number AS products_number, v_credit_card AS credit_card, v_active_member AS active_member, v_estimated_salary AS estimated_salary, v_churn AS churn, batch_id, loaded_at
    FROM keyed
    WHERE cid IS NOT NULL AND key_lines = 1 AND ((credit_score IS NULL OR trim(credit_score) = '') OR v_credit_score IS NOT NULL) AND ((tenure IS NULL OR trim(tenure) = '') OR v_tenure IS NOT NULL) AND ((balance IS NULL OR trim(balance) = '') OR v_balance IS NOT NULL) AND ((products_number IS NULL OR trim(products_number) = '') OR v_products_number IS NOT NULL) AND ((credit_card IS NULL OR trim(credit_card) = '') OR v_credit_card IS NOT NULL) AND ((active_member IS NULL OR trim(active_member) = '') OR v_active_member IS NOT NULL) AND ((estimated_salary IS NULL OR trim(estimated_salary) = '') OR v_estimated_salary IS NOT NULL) AND ((churn IS NULL OR trim(churn) = '') OR v_churn IS NOT NULL)
), paired AS (
    SELECT customer_id, batch_id, balance, churn,
           lag(batch_id) OVER w AS prev_batch_id,
           lag(balance) OVER w AS prev_balance,
           lag(churn) OVER w AS prev_churn
    FROM batches
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)
)
SELECT customer_id, batch_id, prev_batch_id, prev_balance, balance,
       CAST(balance - prev_balance AS DECIMAL(13,2)) AS balance_delta, prev_churn, churn
FROM paired
WHERE prev_batch_id IS NOT NULL
  AND (balance IS DISTINCT FROM prev_balance OR churn IS DISTINCT FROM prev_churn)
