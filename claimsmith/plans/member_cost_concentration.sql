-- The share of each year's paid amount that falls on each hundredth of the members.
WITH e AS (
    SELECT DISTINCT claim_uid, year(incurred_from_date) AS y, empi_id, total_paid_charge AS paid
    FROM ph_f_claim c
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e' AND empi_id <> '00000000-0000-0000-0000-000000000000'
      AND form_type IN ('I', 'P', 'Rx') AND (claim_status = 'A' OR claim_status IS NULL)
      AND incurred_from_month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31' AND paid_date <= DATE '2022-03-31'
      AND NOT EXISTS (SELECT 1 FROM ph_f_cms_member_info x
                      WHERE x.cms_member_info_type = 'CMS_ACO_EXCLUSION_REASON' AND x.empi_id = c.empi_id
                        AND x.effective_period_start_dt_id = c.incurred_from_month_id)
), m AS (
    SELECT y, empi_id, coalesce(sum(paid), 0) AS cost FROM e GROUP BY 1, 2
), r AS (
    SELECT y, cost, (100 * row_number() OVER (PARTITION BY y ORDER BY cost DESC) + count(*) OVER (PARTITION BY y) - 1)
                    // count(*) OVER (PARTITION BY y) AS percentile
    FROM m
), g AS (
    SELECT y, percentile, count(*) AS n, sum(cost) AS paid FROM r GROUP BY 1, 2
)
SELECT y AS incurred_year, percentile, n AS member_count, paid AS paid_amount,
       CAST(sum(paid) OVER (PARTITION BY y ORDER BY percentile) AS DOUBLE) / nullif(CAST(sum(paid) OVER (PARTITION BY y) AS DOUBLE), 0) AS cumulative_share
FROM g
