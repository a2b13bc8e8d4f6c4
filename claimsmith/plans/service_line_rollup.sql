-- Per-claim service-line roll-up, standard run: non-denied lines of the population's listed
-- sources, grouped by population, claim, member and source; distinct line numbers and exact
-- decimal sums returned as double.
SELECT population_id, claim_id, empi_id, source_description,
       CAST(count(DISTINCT line_number) AS BIGINT) AS service_line_count,
       CAST(sum(paid_amount) AS DOUBLE) AS service_paid_amount,
       CAST(sum(billed_amount) AS DOUBLE) AS service_billed_amount,
       CAST(sum(service_allowed_amount) AS DOUBLE) AS service_allowed_amount
FROM ph_f_claim_detail
WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
  AND source_description IN ('CLAIMS_COMMERCIAL', 'CLAIMS_MEDICAID', 'PBM_RX')
  AND (service_status <> 'D' OR service_status IS NULL)
GROUP BY 1, 2, 3, 4
