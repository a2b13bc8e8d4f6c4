-- Every non-denied claim row (copies kept apart) with the number of eligible enrolment rows
-- it matches: same member, population, source and month, and a medical benefit for forms
-- I and P or a pharmacy benefit for form Rx.
WITH enrolment AS (
    <<eligible_member_months>>
), matched AS (
    SELECT c.claim_uid, c.claim_id, c.population_id, c.source_description, c.empi_id,
           c.form_type, c.incurred_from_month_id,
           (SELECT count(*) FROM enrolment e
            WHERE e.empi_id = c.empi_id AND e.population_id = c.population_id
              AND e.claim_source_description = c.source_description
              AND e.month_date_id = c.incurred_from_month_id
              AND CASE WHEN c.form_type IN ('I', 'P') THEN e.benefit_type ILIKE '%medical%'
                       WHEN c.form_type = 'Rx' THEN e.benefit_type ILIKE '%pharm%'
                       ELSE false END) AS n
    FROM ph_f_claim c
    WHERE c.claim_status <> 'D' OR c.claim_status IS NULL
)
SELECT claim_uid, claim_id, population_id, source_description, empi_id, form_type,
       incurred_from_month_id, CAST(n AS BIGINT) AS match_count,
       CASE WHEN n > 0 THEN 1 ELSE 0 END AS member_enrolled_ind
FROM matched
