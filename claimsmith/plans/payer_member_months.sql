-- Enrolment rows the payer report counts as member months, standard run: as the claim-side
-- enrolment but with the four enrolment sources, distinct on the eight report columns.
SELECT DISTINCT population_id, claim_source_description, plan_name, payer_name, month_date_id,
       empi_id, benefit_type, month
FROM di_pr_member_months
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND plan_name IS NOT NULL AND plan_name NOT IN ('HOUSEHOLD')
  AND claim_source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID',
                                   'CLAIMS_MEDICARE_ADV', 'PBM_RX')
  AND month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
  AND cms_exclusion_ind <> 1
