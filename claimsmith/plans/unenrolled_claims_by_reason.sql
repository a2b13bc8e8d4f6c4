-- Claims without enrolment by the first condition that none of the member's rows fits.
WITH u AS (
    SELECT DISTINCT u.*, c.total_paid_charge
    FROM (<<unenrolled_claims>>) u JOIN ph_f_claim c USING (claim_uid)
), counted AS (
    SELECT u.claim_uid, count(e.empi_id) AS n_any,
           count(*) FILTER (e.population_id = u.population_id) AS n_population,
           count(*) FILTER (e.population_id = u.population_id
                            AND e.month_date_id = u.incurred_from_month_id) AS n_month,
           count(*) FILTER (e.population_id = u.population_id
                            AND e.month_date_id = u.incurred_from_month_id
                            AND e.claim_source_description = u.source_description) AS n_source,
           count(*) FILTER (e.population_id = u.population_id
                            AND e.month_date_id = u.incurred_from_month_id
                            AND e.claim_source_description = u.source_description
                            AND e.benefit_type ILIKE CASE WHEN u.form_type = 'Rx' THEN '%pharm%'
                                                          ELSE '%medical%' END) AS n_benefit
    FROM u LEFT JOIN di_pr_member_months e ON e.empi_id = u.empi_id
     AND u.empi_id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY u.claim_uid
)
SELECT source_description, incurred_from_month_id,
       CASE WHEN empi_id IS NULL OR empi_id = '00000000-0000-0000-0000-000000000000'
                 THEN 'unresolved_member'
            WHEN n_any = 0 THEN 'never_enrolled'
            WHEN n_population = 0 THEN 'other_population'
            WHEN n_month = 0 THEN 'other_month'
            WHEN n_source = 0 THEN 'other_source'
            WHEN n_benefit = 0 THEN 'other_benefit'
            ELSE 'excluded' END AS reason,
       count(DISTINCT claim_id) AS claim_count, sum(total_paid_charge) AS paid_amount
FROM u JOIN counted USING (claim_uid)
GROUP BY ALL
