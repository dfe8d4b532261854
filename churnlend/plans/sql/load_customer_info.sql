WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *,
           CASE WHEN regexp_full_match(trim(cif), '-?[0-9]+') THEN TRY_CAST(trim(cif) AS BIGINT) END AS cif_value,
           CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age_value
    FROM profile_landing
), repeated AS (
    SELECT cif_value FROM lines WHERE cif_value IS NOT NULL GROUP BY cif_value HAVING count(*) > 1
), valid AS (
    SELECT * FROM lines
    WHERE cif_value IS NOT NULL
      AND cif_value NOT IN (SELECT cif_value FROM repeated)
      AND (age IS NULL OR trim(age) = '' OR age_value IS NOT NULL)
      AND (name IS NULL OR trim(name) = '' OR strlen(name) <= 20)
      AND (surname IS NULL OR trim(surname) = '' OR strlen(surname) <= 30)
      AND (gender IS NULL OR trim(gender) = '' OR strlen(gender) <= 3)
      AND (job IS NULL OR trim(job) = '' OR strlen(job) <= 30)
      AND (marital IS NULL OR trim(marital) = '' OR strlen(marital) <= 20)
      AND (education IS NULL OR trim(education) = '' OR strlen(education) <= 20)
      AND (country IS NULL OR trim(country) = '' OR strlen(country) <= 30)
), conformed AS (
    SELECT cif_value AS cif,
           CASE WHEN trim(name) <> '' THEN name END AS name,
           CASE WHEN trim(surname) <> '' THEN surname END AS surname,
           CASE WHEN trim(gender) <> '' THEN gender END AS gender,
           age_value AS age,
           CASE WHEN trim(job) <> '' THEN job END AS job,
           CASE WHEN trim(marital) <> '' THEN marital END AS marital,
           CASE WHEN trim(education) <> '' THEN education END AS education,
           CASE WHEN trim(country) <> '' THEN country END AS country
    FROM valid
)
SELECT * FROM customer_info WHERE cif NOT IN (SELECT cif FROM conformed)
UNION ALL
SELECT * FROM conformed
