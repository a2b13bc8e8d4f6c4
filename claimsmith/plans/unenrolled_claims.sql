-- In-scope claim rows (population, listed source, form I/P/Rx, reporting months) that
-- matched no eligible enrolment row.
SELECT claim_uid, claim_id, population_id, source_description, empi_id, form_type,
       incurred_from_month_id
FROM (
    <<claim_enrollment_match>>
) m
WHERE member_enrolled_ind = 0
  AND population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
  AND form_type IN ('I', 'P', 'Rx')
  AND incurred_from_month_id BETWEEN 20200101 AND 20211201
