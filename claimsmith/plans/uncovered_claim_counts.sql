-- Claims and lines of persons without matching coverage: the unenrolled claim metrics rows
-- of the listed sources, medical plus pharmacy.
SELECT population_id, source_description, month_date_id,
       CAST(strptime(CAST(month_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS month,
       CAST(total_med_claim_count + total_rx_claim_count AS BIGINT)
           AS claim_count_for_persons_with_no_coverage,
       CAST(total_med_claim_line_count + total_rx_claim_line_count AS BIGINT)
           AS claim_line_count_for_persons_with_no_coverage
FROM (
    <<claim_metrics>>
) cm
WHERE source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
  AND member_enrolled_ind = 0
