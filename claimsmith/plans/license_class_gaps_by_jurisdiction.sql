-- Per jurisdiction of the licence-class table, each mapped class of the legacy codes it
-- does not have, with the number of code rows giving that class.
WITH x AS (
    <<license_type_crosswalk>>
), k AS (
    SELECT license_class, count(*) AS code_rows FROM x
    WHERE license_class IS NOT NULL GROUP BY 1
), j AS (
    SELECT DISTINCT jurisdiction_id FROM license_class
)
SELECT j.jurisdiction_id, k.license_class, CAST(k.code_rows AS BIGINT) AS code_rows
FROM j, k
WHERE NOT EXISTS (SELECT 1 FROM license_class lc
                  WHERE lc.jurisdiction_id = j.jurisdiction_id
                    AND lc.license_class = k.license_class)
