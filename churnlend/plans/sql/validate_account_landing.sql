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
)
    SELECT source_file, line_no, batch_id, customer_id, 'customer_id' AS column_name, 'null_key' AS violation
    FROM keyed WHERE (customer_id IS NULL OR trim(customer_id) = '')
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'customer_id', 'bad_number'
    FROM keyed WHERE NOT (customer_id IS NULL OR trim(customer_id) = '') AND cid IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'credit_score', 'bad_number'
    FROM keyed WHERE NOT (credit_score IS NULL OR trim(credit_score) = '') AND v_credit_score IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'tenure', 'bad_number'
    FROM keyed WHERE NOT (tenure IS NULL OR trim(tenure) = '') AND v_tenure IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'balance', 'bad_number'
    FROM keyed WHERE NOT (balance IS NULL OR trim(balance) = '') AND v_balance IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'products_number', 'bad_number'
    FROM keyed WHERE NOT (products_number IS NULL OR trim(products_number) = '') AND v_products_number IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'credit_card', 'bad_number'
    FROM keyed WHERE NOT (credit_card IS NULL OR trim(credit_card) = '') AND v_credit_card IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'active_member', 'bad_number'
    FROM keyed WHERE NOT (active_member IS NULL OR trim(active_member) = '') AND v_active_member IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'estimated_salary', 'bad_number'
    FROM keyed WHERE NOT (estimated_salary IS NULL OR trim(estimated_salary) = '') AND v_estimated_salary IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'churn', 'bad_number'
    FROM keyed WHERE NOT (churn IS NULL OR trim(churn) = '') AND v_churn IS NULL
UNION ALL
    SELECT source_file, line_no, batch_id, customer_id, 'customer_id', 'duplicate_key'
    FROM keyed WHERE cid IS NOT NULL AND key_lines > 1
