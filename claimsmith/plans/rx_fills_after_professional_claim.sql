-- Pharmacy claims of the same member and source in the 30 days after each professional claim.
WITH v AS (
    SELECT DISTINCT claim_uid, population_id, source_description, empi_id, incurred_from_date FROM ph_f_claim WHERE form_type = 'P'
)
SELECT v.*, count(DISTINCT r.claim_id) AS fill_count, min(r.incurred_from_date) - v.incurred_from_date AS days_to_first_fill
FROM v LEFT JOIN ph_f_claim r
  ON r.form_type = 'Rx' AND r.population_id = v.population_id AND r.source_description = v.source_description
 AND r.empi_id = v.empi_id AND r.incurred_from_date BETWEEN v.incurred_from_date AND v.incurred_from_date + 30
GROUP BY 1, 2, 3, 4, 5
