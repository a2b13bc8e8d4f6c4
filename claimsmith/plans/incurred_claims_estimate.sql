-- The final paid amount of each incurred month, from how older months of the source developed.
WITH e AS (
    SELECT DISTINCT claim_uid, population_id AS p, source_description AS s, incurred_from_month_id AS m, total_paid_charge AS paid,
           date_diff('month', incurred_from_month, DATE '2022-03-01') AS age,
           date_diff('month', incurred_from_month, paid_date) AS delay
    FROM ph_f_claim c
    WHERE population_id = 'c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e'
      AND form_type IN ('I', 'P', 'Rx') AND (claim_status = 'A' OR claim_status IS NULL)
      AND incurred_from_month BETWEEN DATE '2020-01-01' AND DATE '2021-12-31' AND paid_date <= DATE '2022-03-31'
      AND NOT EXISTS (SELECT 1 FROM ph_f_cms_member_info x
                      WHERE x.cms_member_info_type = 'CMS_ACO_EXCLUSION_REASON' AND x.empi_id = c.empi_id
                        AND x.effective_period_start_dt_id = c.incurred_from_month_id)
), cumulative AS (
    SELECT p, s, m, age, k, coalesce(sum(paid) FILTER (delay <= k), 0) AS c
    FROM e, range(3, 27) r(k) GROUP BY ALL
), factor AS (
    SELECT a.s, a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
    FROM cumulative a JOIN cumulative b ON b.s IS NOT DISTINCT FROM a.s AND b.m = a.m AND b.k = a.k + 1
    WHERE a.age > a.k GROUP BY 1, 2
)
SELECT p AS population_id, c.s AS source_description, m AS incurred_from_month_id, c.c AS paid_to_date,
       coalesce(product(f), 1) AS completion_factor, CAST(c.c AS DOUBLE) * coalesce(product(f), 1) AS estimated_paid
FROM cumulative c LEFT JOIN factor ON factor.s IS NOT DISTINCT FROM c.s AND factor.k >= c.age
WHERE c.k = c.age GROUP BY p, c.s, m, c.c
