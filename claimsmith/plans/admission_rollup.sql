-- Admission totals per population, source, month and enrolled flag of the population's
-- admission feed rows; the average stay is the plain mean of the row averages, rounded to
-- one decimal half away from zero (computed in integer cents so ties are exact).
SELECT population_id, source_description, month_date_id, member_enrolled_ind,
       CAST(sum(acute_count) AS BIGINT) AS acute_admit_count,
       CAST(sum(acute_days_total) AS BIGINT) AS acute_days,
       CASE WHEN count(acute_days_avg) > 0 THEN
           CAST(sign(CAST(sum(acute_days_avg) * 100 AS HUGEINT))
                * ((2 * abs(CAST(sum(acute_days_avg) * 100 AS HUGEINT)) + 10 * count(acute_days_avg))
                   // (20 * count(acute_days_avg))) AS DOUBLE) / 10
       END AS acute_avg_los,
       CAST(sum(ed_admit_to_ip_count) AS BIGINT) AS er_admit_count
FROM di_f_agg_hosp_adm
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
GROUP BY 1, 2, 3, 4
