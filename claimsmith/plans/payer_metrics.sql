-- Monthly payer report, standard run, as plain SQL: member months per population, source,
-- payer and month joined to the enrolled claim metrics of that source and month, then the
-- admission, visit and no-coverage values overwritten where a matching row exists.
WITH enrolment AS (
    SELECT DISTINCT population_id, claim_source_description, plan_name, payer_name,
           month_date_id, empi_id, benefit_type, month
    FROM di_pr_member_months
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
      AND plan_name IS NOT NULL AND plan_name NOT IN ('HOUSEHOLD')
      AND claim_source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID',
                                       'CLAIMS_MEDICARE_ADV', 'PBM_RX')
      AND month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
      AND cms_exclusion_ind <> 1
), cm AS (
    <<claim_metrics>>
), members AS (
    SELECT population_id, claim_source_description AS source_description,
           payer_name AS payer, month_date_id,
           count(DISTINCT CASE WHEN benefit_type ILIKE '%medical%' THEN empi_id END) AS med_mm,
           count(DISTINCT CASE WHEN benefit_type ILIKE '%pharmacy%' THEN empi_id END) AS rx_mm
    FROM enrolment
    GROUP BY 1, 2, 3, 4
), adm AS (
    SELECT population_id, source_description, month_date_id,
           sum(acute_count) AS a, sum(acute_days_total) AS d,
           sum(acute_days_avg) AS los_sum, count(acute_days_avg) AS los_n,
           sum(ed_admit_to_ip_count) AS e
    FROM di_f_agg_hosp_adm
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e' AND member_enrolled_ind = 1
    GROUP BY 1, 2, 3
), vis AS (
    SELECT population_id, source_description, month_date_id,
           sum(accountable_provider_visit_count) AS ap,
           sum(non_specialist_visit_count) AS ns, sum(specialist_visit_count) AS sp
    FROM di_f_agg_encounter_detail
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e' AND member_enrolled_ind = 1
    GROUP BY 1, 2, 3
), unc AS (
    SELECT population_id, source_description, month_date_id,
           total_med_claim_count + total_rx_claim_count AS c,
           total_med_claim_line_count + total_rx_claim_line_count AS l
    FROM cm
    WHERE source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
      AND member_enrolled_ind = 0
), base AS (
    SELECT m.*, cm.hdr_ttl_paid_med, cm.hdr_ttl_allowed_med, cm.hdr_ttl_billed_med,
           cm.hdr_ttl_paid_rx, cm.hdr_ttl_allowed_rx, cm.hdr_ttl_billed_rx,
           cm.total_med_claim_count, cm.total_med_claim_line_count,
           cm.total_rx_claim_count, cm.total_rx_claim_line_count,
           cm.svc_ttl_paid_med, cm.svc_ttl_allowed_med, cm.svc_ttl_billed_med,
           cm.svc_ttl_paid_rx, cm.svc_ttl_allowed_rx, cm.svc_ttl_billed_rx
    FROM members m
    LEFT JOIN cm ON cm.population_id = m.population_id
                AND cm.source_description = m.source_description
                AND cm.month_date_id = m.month_date_id AND cm.member_enrolled_ind = 1
)
SELECT TIMESTAMP '2022-01-15 12:00:00' AS snapshot_dt_tm, 'client_a' AS client_schema,
       'PLATFORM_A' AS platform, b.source_description, b.payer, CAST(NULL AS VARCHAR) AS plan,
       CAST(strptime(CAST(b.month_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS month,
       b.med_mm AS medical_member_months,
       b.hdr_ttl_paid_med AS medical_total_paid_amount,
       b.hdr_ttl_allowed_med AS medical_total_allowed_amount,
       b.hdr_ttl_billed_med AS medical_total_billed_amount,
       CASE WHEN b.med_mm > 0 THEN sign(b.hdr_ttl_paid_med) * ((2 * abs(CAST(b.hdr_ttl_paid_med * 100 AS HUGEINT)) + b.med_mm) // (2 * b.med_mm)) / 100 END AS medical_paid_pmpm,
       CASE WHEN b.med_mm > 0 THEN sign(b.hdr_ttl_allowed_med) * ((2 * abs(CAST(b.hdr_ttl_allowed_med * 100 AS HUGEINT)) + b.med_mm) // (2 * b.med_mm)) / 100 END AS medical_allowed_pmpm,
       CASE WHEN b.med_mm > 0 THEN sign(b.hdr_ttl_billed_med) * ((2 * abs(CAST(b.hdr_ttl_billed_med * 100 AS HUGEINT)) + b.med_mm) // (2 * b.med_mm)) / 100 END AS medical_billed_pmpm,
       b.total_med_claim_count AS medical_claim_count,
       b.total_med_claim_line_count AS medical_claim_line_count,
       b.rx_mm AS pharmacy_member_months,
       b.hdr_ttl_paid_rx AS pharmacy_total_paid_amount,
       b.hdr_ttl_allowed_rx AS pharmacy_total_allowed_amount,
       b.hdr_ttl_billed_rx AS pharmacy_total_billed_amount,
       CASE WHEN b.rx_mm > 0 THEN sign(b.hdr_ttl_paid_rx) * ((2 * abs(CAST(b.hdr_ttl_paid_rx * 100 AS HUGEINT)) + b.rx_mm) // (2 * b.rx_mm)) / 100 END AS pharmacy_paid_pmpm,
       CASE WHEN b.rx_mm > 0 THEN sign(b.hdr_ttl_allowed_rx) * ((2 * abs(CAST(b.hdr_ttl_allowed_rx * 100 AS HUGEINT)) + b.rx_mm) // (2 * b.rx_mm)) / 100 END AS pharmacy_allowed_pmpm,
       CASE WHEN b.rx_mm > 0 THEN sign(b.hdr_ttl_billed_rx) * ((2 * abs(CAST(b.hdr_ttl_billed_rx * 100 AS HUGEINT)) + b.rx_mm) // (2 * b.rx_mm)) / 100 END AS pharmacy_billed_pmpm,
       b.total_rx_claim_count AS pharmacy_claim_count,
       b.total_rx_claim_line_count AS pharmacy_claim_line_count,
       CASE WHEN u.population_id IS NOT NULL THEN u.c ELSE 0 END AS claim_count_for_persons_with_no_coverage,
       CASE WHEN u.population_id IS NOT NULL THEN u.l ELSE 0 END AS claim_line_count_for_persons_with_no_coverage,
       CASE WHEN v.population_id IS NOT NULL AND b.source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX') THEN v.ap ELSE 0 END AS accountable_provider_visit_count,
       0.0 AS accountable_provider_visits_per_1000_mbr_yrs,
       CASE WHEN a.population_id IS NOT NULL THEN a.a ELSE 0 END AS acute_admit_count,
       CASE WHEN a.population_id IS NOT NULL THEN a.d ELSE 0 END AS acute_days,
       CASE WHEN a.population_id IS NOT NULL THEN
            CASE WHEN a.los_n > 0 THEN sign(a.los_sum) * ((2 * abs(CAST(a.los_sum * 100 AS HUGEINT)) + 10 * a.los_n) // (20 * a.los_n)) / 10 END
            ELSE 0 END AS acute_avg_los,
       0.0 AS acute_admits_per_1000_mbr_yrs, 0.0 AS acute_days_per_1000_mbr_yrs,
       CASE WHEN a.population_id IS NOT NULL THEN a.e ELSE 0 END AS er_admit_count,
       0.0 AS er_admits_per_1000_mbr_yrs,
       CASE WHEN v.population_id IS NOT NULL AND b.source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX') THEN v.ns ELSE 0 END AS non_specialist_visit_count,
       0.0 AS non_specialist_visits_per_1000_mbr_yrs,
       CASE WHEN v.population_id IS NOT NULL AND b.source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX') THEN v.sp ELSE 0 END AS specialist_visit_count,
       0.0 AS specialist_visits_per_1000_mbr_yrs,
       CAST(NULL AS VARCHAR) AS benefit_type, b.population_id,
       b.svc_ttl_paid_med AS medical_service_paid_amount,
       b.svc_ttl_allowed_med AS medical_service_allowed_amount,
       b.svc_ttl_billed_med AS medical_service_billed_amount,
       b.svc_ttl_paid_rx AS pharmacy_service_paid_amount,
       b.svc_ttl_allowed_rx AS pharmacy_service_allowed_amount,
       b.svc_ttl_billed_rx AS pharmacy_service_billed_amount
FROM base b
LEFT JOIN adm a ON a.population_id = b.population_id AND a.source_description = b.source_description
               AND a.month_date_id = b.month_date_id
LEFT JOIN vis v ON v.population_id = b.population_id AND v.source_description = b.source_description
               AND v.month_date_id = b.month_date_id
LEFT JOIN unc u ON u.population_id = b.population_id AND u.source_description = b.source_description
               AND u.month_date_id = b.month_date_id
