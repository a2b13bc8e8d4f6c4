-- Distinct medical and pharmacy members per population, source, payer and month of the
-- payer report's enrolment rows ('medical' and 'pharmacy' matched ignoring case).
SELECT population_id, claim_source_description AS source_description, payer_name AS payer, month,
       count(DISTINCT CASE WHEN benefit_type ILIKE '%medical%' THEN empi_id END)
           AS medical_member_months,
       count(DISTINCT CASE WHEN benefit_type ILIKE '%pharmacy%' THEN empi_id END)
           AS pharmacy_member_months
FROM (
    <<payer_member_months>>
) mm
GROUP BY 1, 2, 3, 4
