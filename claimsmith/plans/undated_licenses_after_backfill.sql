-- Licences of jurisdiction 37 that stay undated after the backfill, with the first condition that
-- none of their chains meets.
WITH d AS (<<legacy_date_parse>>), chain AS (
    SELECT l.license_id, l.agent_id,
           CASE WHEN l.license_status_code IS NULL OR l.license_status_code NOT IN ('Y', 'N') THEN 1
                WHEN lc.license_class_id IS NULL THEN 2
                WHEN a.global_entity_id IS NULL THEN 3
                WHEN ia.global_entity_id IS NULL OR coalesce(ia.scn, a.oin) IS NULL THEN 4
                WHEN EXISTS (SELECT 1 FROM legacy_received r WHERE r.legacy_table = 'ag002' AND r.pridno = coalesce(ia.scn, a.oin)) THEN 5
                WHEN d.pridno IS NULL THEN 6
                WHEN d.raw_kind IN ('missing', 'unknown') THEN 7
                WHEN d.raw_kind = 'malformed' THEN 8 ELSE 9 END AS fails
    FROM license l
    LEFT JOIN license_class lc ON lc.license_class_id = l.license_class_id AND lc.license_class_desc = 'Adjust'
    LEFT JOIN agent a ON a.agent_id = l.agent_id
    LEFT JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
    LEFT JOIN d ON d.legacy_table = 'pa002' AND d.pridno = coalesce(ia.scn, a.oin)
    WHERE l.jurisdiction_id = 37 AND l.received_date IS NULL
)
SELECT license_id, agent_id, ['status', 'class', 'person', 'legacy_id', 'agent_record', 'no_record', 'no_date', 'bad_date'][max(fails)] AS reason
FROM chain GROUP BY 1, 2 HAVING max(fails) < 9
