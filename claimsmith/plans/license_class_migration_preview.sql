-- Dry run of the licence-class migration for jurisdiction 37: the candidate classes as the
-- rows it would insert (no id drawn), and the existing TMP rows whose description the
-- relabel would change.
WITH cand AS (
    <<license_class_candidates>>
)
SELECT 'insert' AS change_kind, CAST(NULL AS BIGINT) AS license_class_id,
       CAST(37 AS BIGINT) AS jurisdiction_id, license_class,
       CASE WHEN license_class = 'TMP' THEN 'Temp Prod' ELSE license_class_desc END
           AS license_class_desc,
       isactive, eff_date AS effective_date, term_date AS termination_date,
       'migration' AS user_created, TIMESTAMP '2022-01-15 12:00:00' AS date_created,
       'migration' AS user_last_modified, TIMESTAMP '2022-01-15 12:00:00' AS date_last_modified,
       'ST_LICENSE_CLASS' AS process_type, CAST(0 AS BIGINT) AS version_ol
FROM cand
UNION ALL
SELECT 'update', license_class_id, jurisdiction_id, license_class, 'Temp Prod', isactive,
       effective_date, termination_date, user_created, date_created, user_last_modified,
       date_last_modified, process_type, version_ol
FROM license_class
WHERE jurisdiction_id = 37 AND license_class = 'TMP'
  AND license_class_desc IS DISTINCT FROM 'Temp Prod'
