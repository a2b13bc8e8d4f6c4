-- The backfill with malformed dates set aside, for undated Y/N licences of every
-- jurisdiction: the Adjust class takes its pa002 date; an ag002 record drops the chain.
WITH chain AS (
    SELECT l.license_id, lc.license_class_desc, coalesce(ia.scn, a.oin) AS k
    FROM license l
    JOIN license_class lc ON lc.license_class_id = l.license_class_id
    JOIN agent a ON a.agent_id = l.agent_id
    JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
    WHERE l.license_status_code IN ('Y', 'N') AND l.received_date IS NULL
      AND lc.license_class_desc IN ('Prod', 'S Liness', 'Adjust')
), cands AS (
    SELECT c.license_id,
           CASE WHEN regexp_full_match(pa.received_raw, '[0-9]{8}')
                THEN CAST(try_strptime(pa.received_raw, '%Y%m%d') AS DATE) END AS st_received_date
    FROM chain c
    JOIN legacy_received pa ON pa.pridno = c.k AND pa.legacy_table = 'pa002'
    WHERE c.license_class_desc = 'Adjust'
      AND pa.received_raw IS NOT NULL AND pa.received_raw <> '00000000'
      AND NOT EXISTS (SELECT 1 FROM legacy_received ag
                      WHERE ag.legacy_table = 'ag002' AND ag.pridno = c.k)
), fill AS (
    SELECT license_id, min(st_received_date) AS d FROM cands
    WHERE st_received_date IS NOT NULL GROUP BY 1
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
