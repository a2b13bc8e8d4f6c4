-- Undated Y/N licences of jurisdiction 37 (any class) and the number of legacy tables that
-- offer some date under any of their aliases' keys.
WITH chain AS (
    SELECT l.license_id, coalesce(ia.scn, a.oin) AS k
    FROM license l
    JOIN license_class lc ON lc.license_class_id = l.license_class_id
    JOIN agent a ON a.agent_id = l.agent_id
    JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
    WHERE l.jurisdiction_id = 37 AND l.license_status_code IN ('Y', 'N')
      AND l.received_date IS NULL
)
SELECT c.license_id, CAST(count(DISTINCT r.legacy_table) AS BIGINT) AS tables_with_date
FROM chain c
JOIN legacy_received r ON r.pridno = c.k
WHERE r.received_raw IS NOT NULL AND r.received_raw <> '00000000'
GROUP BY 1
