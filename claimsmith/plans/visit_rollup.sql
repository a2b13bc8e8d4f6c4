-- Visit totals per population, source, month and enrolled flag of the population's
-- encounter feed rows.
SELECT population_id, source_description, month_date_id, member_enrolled_ind,
       CAST(sum(accountable_provider_visit_count) AS BIGINT) AS accountable_provider_visit_count,
       CAST(sum(non_specialist_visit_count) AS BIGINT) AS non_specialist_visit_count,
       CAST(sum(specialist_visit_count) AS BIGINT) AS specialist_visit_count
FROM di_f_agg_encounter_detail
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
GROUP BY 1, 2, 3, 4
