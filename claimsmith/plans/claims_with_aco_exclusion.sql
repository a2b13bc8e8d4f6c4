-- Claim rows that pass every eligibility rule except the ACO exclusion, and carry an
-- exclusion reason for the member that month.
SELECT population_id, source_description, incurred_from_month_id, empi_id, form_type, claim_id,
       total_paid_charge, total_billed_charge, adjudicated_payer_allowed_amount
FROM ph_f_claim c
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND form_type IN ('I', 'P', 'Rx')
  AND (claim_status IN ('A') OR claim_status IS NULL)
  AND incurred_from_month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
  AND paid_date <= DATE '2022-03-31'
  AND EXISTS (SELECT 1 FROM ph_f_cms_member_info x
              WHERE x.cms_member_info_type = 'CMS_ACO_EXCLUSION_REASON'
                AND x.empi_id = c.empi_id
                AND x.effective_period_start_dt_id = c.incurred_from_month_id)
