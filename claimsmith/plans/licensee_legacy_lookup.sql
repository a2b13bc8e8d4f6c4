-- Each agent alias (agents with a person only) with its lookup key, the alias's legacy
-- person id or else the agent's organisation id, and every legacy record under that key.
SELECT a.agent_id, a.global_entity_id, ia.scn, coalesce(ia.scn, a.oin) AS lookup_key,
       r.legacy_table, r.received_raw
FROM agent a
JOIN identity_alias ia ON ia.global_entity_id = a.global_entity_id
LEFT JOIN legacy_received r ON r.pridno = coalesce(ia.scn, a.oin)
