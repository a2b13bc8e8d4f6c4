-- Dated licences of jurisdiction 37 next to the legacy dates of their class's table.
WITH d AS (<<legacy_date_parse>>), l AS (
    SELECT l.license_id, l.agent_id, l.received_date,
           CASE lc.license_class_desc WHEN 'Prod' THEN 'ag002' WHEN 'S Lines' THEN 'el002' ELSE 'pa002' END AS t
    FROM license l JOIN license_class lc ON lc.license_class_id = l.license_class_id
    WHERE l.jurisdiction_id = 37 AND l.license_status_code IN ('Y', 'N') AND l.received_date IS NOT NULL
      AND lc.license_class_desc IN ('Prod', 'S Lines', 'Adjust')
), o AS (
    SELECT l.license_id, l.received_date, min(d.received_date) AS legacy_date, bool_or(d.received_date = l.received_date) AS known
    FROM l LEFT JOIN agent a ON a.agent_id = l.agent_id
    LEFT JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
    LEFT JOIN d ON d.legacy_table = l.t AND ia.global_entity_id IS NOT NULL AND d.pridno = coalesce(ia.scn, a.oin)
    GROUP BY 1, 2
)
SELECT license_id, received_date, legacy_date,
       CASE WHEN legacy_date IS NULL THEN 'no_legacy_date' WHEN received_date = legacy_date THEN 'equal'
            WHEN known THEN 'other_record' WHEN received_date < legacy_date THEN 'earlier' ELSE 'later' END AS outcome
FROM o
