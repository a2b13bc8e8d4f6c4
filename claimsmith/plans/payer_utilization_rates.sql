-- Admissions, days and visits of enrolled members per 1000 medical member years. The payer
-- report has visits for three sources only.
WITH m AS (
    SELECT population_id, claim_source_description AS source_description, month_date_id, month,
           count(DISTINCT empi_id) FILTER (benefit_type ILIKE '%medical%') AS n
    FROM (<<payer_member_months>>) a GROUP BY ALL
), adm AS (
    SELECT * FROM (<<admission_rollup>>) b WHERE member_enrolled_ind = 1
), vis AS (
    SELECT * FROM (<<visit_rollup>>) c WHERE member_enrolled_ind = 1
      AND source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
)
SELECT population_id, source_description, m.month, n AS medical_member_months,
       CASE WHEN adm.population_id IS NULL THEN 0 ELSE acute_admit_count END * 12000.0::DOUBLE / nullif(n, 0),
       CASE WHEN adm.population_id IS NULL THEN 0 ELSE acute_days END * 12000.0::DOUBLE / nullif(n, 0),
       CASE WHEN adm.population_id IS NULL THEN 0 ELSE er_admit_count END * 12000.0::DOUBLE / nullif(n, 0),
       CASE WHEN vis.population_id IS NULL THEN 0 ELSE accountable_provider_visit_count END * 12000.0::DOUBLE / nullif(n, 0),
       CASE WHEN vis.population_id IS NULL THEN 0 ELSE non_specialist_visit_count END * 12000.0::DOUBLE / nullif(n, 0),
       CASE WHEN vis.population_id IS NULL THEN 0 ELSE specialist_visit_count END * 12000.0::DOUBLE / nullif(n, 0)
FROM m LEFT JOIN adm USING (population_id, source_description, month_date_id)
LEFT JOIN vis USING (population_id, source_description, month_date_id)
