-- Undated Y/N licences of jurisdiction 37 with the legacy date their class selects: only
-- the Adjust class selects one (from pa002); a chain whose key has an ag002 record drops.
WITH chain AS (
    SELECT l.license_id, a.npn, ia.scn, lc.license_class_desc, l.received_date,
           coalesce(ia.scn, a.oin) AS k
    FROM license l
    JOIN license_class lc ON lc.license_class_id = l.license_class_id
    JOIN agent a ON a.agent_id = l.agent_id
    JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
    WHERE l.jurisdiction_id = 37 AND l.license_status_code IN ('Y', 'N')
      AND l.received_date IS NULL
      AND lc.license_class_desc IN ('Prod', 'S Liness', 'Adjust')
)
SELECT DISTINCT c.license_id, c.npn, c.scn, c.license_class_desc AS license_class,
       pa.received_raw AS st_raw_date,
       CASE WHEN regexp_full_match(pa.received_raw, '[0-9]{8}')
            THEN CAST(try_strptime(pa.received_raw, '%Y%m%d') AS DATE) END AS st_received_date,
       c.received_date AS license_received_date
FROM chain c
JOIN legacy_received pa ON pa.pridno = c.k AND pa.legacy_table = 'pa002'
WHERE c.license_class_desc = 'Adjust'
  AND pa.received_raw IS NOT NULL AND pa.received_raw <> '00000000'
  AND NOT EXISTS (SELECT 1 FROM legacy_received ag
                  WHERE ag.legacy_table = 'ag002' AND ag.pridno = c.k)
