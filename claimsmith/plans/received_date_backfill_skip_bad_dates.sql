-- The whole licence table after the backfill with malformed dates set aside: each undated
-- licence with valid candidates takes the earliest, with the backfill's audit values.
WITH fill AS (
    SELECT license_id, min(st_received_date) AS d
    FROM (
        <<received_date_candidates>>
    ) c
    WHERE st_received_date IS NOT NULL
    GROUP BY 1
)
SELECT l.license_id, l.agent_id, l.jurisdiction_id, l.license_class_id, l.license_status_code,
       CASE WHEN f.d IS NOT NULL AND l.received_date IS NULL THEN f.d
            ELSE l.received_date END AS received_date,
       CASE WHEN f.d IS NOT NULL AND l.received_date IS NULL THEN 'backfill'
            ELSE l.user_last_modified END AS user_last_modified,
       CASE WHEN f.d IS NOT NULL AND l.received_date IS NULL THEN TIMESTAMP '2022-01-15 12:00:00'
            ELSE l.date_last_modified END AS date_last_modified,
       CASE WHEN f.d IS NOT NULL AND l.received_date IS NULL THEN 'RECEIVED_DATE_BACKFILL'
            ELSE l.process_type END AS process_type
FROM license l
LEFT JOIN fill f ON f.license_id = l.license_id
