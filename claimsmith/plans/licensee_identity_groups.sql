-- Persons linked by shared legacy numbers, directly or through others.
WITH RECURSIVE r AS (
    SELECT DISTINCT global_entity_id AS g, scn FROM identity_alias
), reach AS (
    SELECT DISTINCT g, g AS other FROM r
    UNION
    SELECT reach.g, b.g FROM reach JOIN r a ON a.g = reach.other JOIN r b ON b.scn = a.scn
), least AS (
    SELECT g, min(other) AS group_id FROM reach GROUP BY 1
)
SELECT g AS global_entity_id, group_id, count(DISTINCT r.g) OVER (PARTITION BY group_id) AS person_count,
       count(DISTINCT scn) OVER (PARTITION BY group_id) AS legacy_id_count
FROM least JOIN r USING (g)
QUALIFY row_number() OVER (PARTITION BY g) = 1
