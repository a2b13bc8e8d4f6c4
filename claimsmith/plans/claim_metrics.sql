-- Monthly claim metrics, standard run, as plain joins: every non-denied claim row left
-- joined to each matching distinct enrolment row (so a claim matching k rows is summed
-- k times) and to its service-line roll-up, then grouped by population, source, month
-- and enrolled flag.
WITH enrolment AS (
    SELECT DISTINCT population_id, enrollment_source_description, claim_source_description,
           benefit_type, month_date_id, empi_id
    FROM di_pr_member_months
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
      AND plan_name IS NOT NULL AND plan_name NOT IN ('HOUSEHOLD')
      AND claim_source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
      AND month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
      AND cms_exclusion_ind <> 1
), lines AS (
    SELECT population_id, claim_id, empi_id, source_description,
           count(DISTINCT line_number) AS n_lines,
           sum(paid_amount) AS paid, sum(billed_amount) AS billed,
           sum(service_allowed_amount) AS allowed
    FROM ph_f_claim_detail
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
      AND (service_status <> 'D' OR service_status IS NULL)
      AND source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
    GROUP BY 1, 2, 3, 4
), rows AS (
    SELECT c.population_id, c.source_description, c.incurred_from_month_id AS month_date_id,
           CASE WHEN e.empi_id IS NULL THEN 0 ELSE 1 END AS member_enrolled_ind,
           c.claim_id, c.form_type IN ('I', 'P') AS med, c.form_type = 'Rx' AS rx,
           c.total_paid_charge AS hp, c.total_billed_charge AS hb,
           c.adjudicated_payer_allowed_amount AS ha,
           l.n_lines, l.paid AS sp, l.billed AS sb, l.allowed AS sa
    FROM ph_f_claim c
    LEFT JOIN enrolment e
      ON e.empi_id = c.empi_id AND e.population_id = c.population_id
     AND e.claim_source_description = c.source_description
     AND e.month_date_id = c.incurred_from_month_id
     AND CASE WHEN c.form_type IN ('I', 'P') THEN e.benefit_type ILIKE '%medical%'
              WHEN c.form_type = 'Rx' THEN e.benefit_type ILIKE '%pharm%' END
    LEFT JOIN lines l
      ON l.empi_id = c.empi_id AND l.claim_id = c.claim_id
     AND l.population_id = c.population_id AND l.source_description = c.source_description
    WHERE c.claim_status <> 'D' OR c.claim_status IS NULL
)
SELECT TIMESTAMP '2022-01-15 12:00:00' AS snapshot_dt_tm, 'client_a' AS client_schema,
       population_id, source_description, month_date_id, member_enrolled_ind,
       count(DISTINCT CASE WHEN med THEN claim_id END) AS total_med_claim_count,
       CAST(sum(CASE WHEN med THEN n_lines ELSE 0 END) AS BIGINT) AS total_med_claim_line_count,
       count(DISTINCT CASE WHEN rx THEN claim_id END) AS total_rx_claim_count,
       CAST(sum(CASE WHEN rx THEN n_lines ELSE 0 END) AS BIGINT) AS total_rx_claim_line_count,
       sum(hp) AS hdr_ttl_paid, sum(hb) AS hdr_ttl_billed, sum(ha) AS hdr_ttl_allowed,
       sum(CASE WHEN med THEN hp END) AS hdr_ttl_paid_med,
       sum(CASE WHEN rx THEN hp END) AS hdr_ttl_paid_rx,
       sum(CASE WHEN med THEN hb END) AS hdr_ttl_billed_med,
       sum(CASE WHEN rx THEN hb END) AS hdr_ttl_billed_rx,
       sum(CASE WHEN med THEN ha END) AS hdr_ttl_allowed_med,
       sum(CASE WHEN rx THEN ha END) AS hdr_ttl_allowed_rx,
       CAST(sum(n_lines) AS BIGINT) AS service_line_count,
       CAST(sum(sp) AS DOUBLE) AS service_paid_amount,
       CAST(sum(sb) AS DOUBLE) AS service_billed_amount,
       CAST(sum(sa) AS DOUBLE) AS service_allowed_amount,
       CAST(sum(CASE WHEN med THEN sp END) AS DOUBLE) AS svc_ttl_paid_med,
       CAST(sum(CASE WHEN rx THEN sp END) AS DOUBLE) AS svc_ttl_paid_rx,
       CAST(sum(CASE WHEN med THEN sb END) AS DOUBLE) AS svc_ttl_billed_med,
       CAST(sum(CASE WHEN rx THEN sb END) AS DOUBLE) AS svc_ttl_billed_rx,
       CAST(sum(CASE WHEN med THEN sa END) AS DOUBLE) AS svc_ttl_allowed_med,
       CAST(sum(CASE WHEN rx THEN sa END) AS DOUBLE) AS svc_ttl_allowed_rx
FROM rows
GROUP BY population_id, source_description, month_date_id, member_enrolled_ind
