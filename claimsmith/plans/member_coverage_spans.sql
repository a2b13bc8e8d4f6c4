-- Runs of consecutive covered months per member, source and benefit, and the gaps before them.
WITH m AS (
    SELECT population_id, claim_source_description AS source_description, empi_id,
           'medical' AS benefit, month
    FROM (<<payer_member_months>>) a WHERE benefit_type ILIKE '%medical%'
    UNION
    SELECT population_id, claim_source_description, empi_id, 'pharmacy', month
    FROM (<<payer_member_months>>) b WHERE benefit_type ILIKE '%pharm%'
), starts AS (
    SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM m x WHERE x.population_id = m.population_id
          AND x.source_description = m.source_description AND x.benefit = m.benefit
          AND x.empi_id IS NOT DISTINCT FROM m.empi_id AND x.month = m.month - INTERVAL 1 MONTH)
), placed AS (
    SELECT m.population_id, m.source_description, m.empi_id, m.benefit, m.month,
           max(s.month) AS start_month
    FROM m JOIN starts s ON s.population_id = m.population_id
     AND s.source_description = m.source_description AND s.benefit = m.benefit
     AND s.empi_id IS NOT DISTINCT FROM m.empi_id AND s.month <= m.month
    GROUP BY ALL
), spans AS (
    SELECT population_id, source_description, empi_id, benefit, start_month,
           max(month) AS end_month, count(*) AS month_count
    FROM placed GROUP BY ALL
)
SELECT *, date_diff('month', lag(end_month) OVER (
           PARTITION BY population_id, source_description, empi_id, benefit ORDER BY start_month),
           start_month) - 1 AS gap_months_before
FROM spans
