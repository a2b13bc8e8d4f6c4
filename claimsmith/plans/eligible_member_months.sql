-- Enrolment rows that claims may match, standard run: the population's rows with a plan
-- other than HOUSEHOLD, a listed claim source, a month in range and no CMS exclusion
-- (a NULL flag drops the row too), distinct on the six columns the match uses.
SELECT DISTINCT population_id, enrollment_source_description, claim_source_description,
       benefit_type, month_date_id, empi_id
FROM di_pr_member_months
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND plan_name IS NOT NULL AND plan_name NOT IN ('HOUSEHOLD')
  AND claim_source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
  AND month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
  AND cms_exclusion_ind <> 1
