WITH spellings AS (
    SELECT country AS variant, count(*) AS profiles,
           lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS name_key
    FROM customer_info WHERE country IS NOT NULL GROUP BY country
)
SELECT variant,
       first(variant ORDER BY profiles DESC, variant ASC) OVER (PARTITION BY name_key) AS canonical,
       profiles
FROM spellings
