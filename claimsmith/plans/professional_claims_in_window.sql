-- Distinct professional claims of the population incurred in the three years up to
-- 2021-12-31.
SELECT DISTINCT source_description, population_id, claim_uid, form_type, empi_id,
       incurred_from_date AS p_incurred_from_date
FROM ph_f_claim
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND form_type = 'P'
  AND incurred_from_date BETWEEN DATE '2018-12-31' AND DATE '2021-12-31'
