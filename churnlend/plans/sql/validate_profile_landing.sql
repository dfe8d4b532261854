WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *,
           CASE WHEN regexp_full_match(trim(cif), '-?[0-9]+') THEN TRY_CAST(trim(cif) AS BIGINT) END AS cif_value
    FROM profile_landing
), checks AS (
    SELECT source_file, line_no, cif, 'cif' AS column_name, 'null_key' AS violation
    FROM lines WHERE cif IS NULL OR trim(cif) = ''
    UNION ALL
    SELECT source_file, line_no, cif, 'cif', 'bad_number'
    FROM lines WHERE NOT (cif IS NULL OR trim(cif) = '') AND cif_value IS NULL
    UNION ALL
    SELECT source_file, line_no, cif, 'age', 'bad_number'
    FROM lines WHERE NOT (age IS NULL OR trim(age) = '')
                 AND (NOT regexp_full_match(trim(age), '-?[0-9]+') OR TRY_CAST(trim(age) AS INTEGER) IS NULL)
    UNION ALL
    SELECT source_file, line_no, cif, 'name', 'too_long' FROM lines WHERE trim(name) <> '' AND strlen(name) > 20
    UNION ALL
    SELECT source_file, line_no, cif, 'surname', 'too_long' FROM lines WHERE trim(surname) <> '' AND strlen(surname) > 30
    UNION ALL
    SELECT source_file, line_no, cif, 'gender', 'too_long' FROM lines WHERE trim(gender) <> '' AND strlen(gender) > 3
    UNION ALL
    SELECT source_file, line_no, cif, 'job', 'too_long' FROM lines WHERE trim(job) <> '' AND strlen(job) > 30
    UNION ALL
    SELECT source_file, line_no, cif, 'marital', 'too_long' FROM lines WHERE trim(marital) <> '' AND strlen(marital) > 20
    UNION ALL
    SELECT source_file, line_no, cif, 'education', 'too_long' FROM lines WHERE trim(education) <> '' AND strlen(education) > 20
    UNION ALL
    SELECT source_file, line_no, cif, 'country', 'too_long' FROM lines WHERE trim(country) <> '' AND strlen(country) > 30
    UNION ALL
    SELECT source_file, line_no, cif, 'cif', 'duplicate_key'
    FROM lines
    WHERE cif_value IN (SELECT cif_value FROM lines WHERE cif_value IS NOT NULL GROUP BY cif_value HAVING count(*) > 1)
)
SELECT * FROM checks
