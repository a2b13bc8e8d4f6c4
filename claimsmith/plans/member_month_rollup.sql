-- Members and member months for each source or all, each payer or all, and every period.
WITH r AS (
    SELECT population_id, claim_source_description AS s, payer_name AS q, empi_id, benefit_type, month
    FROM (<<payer_member_months>>) a
), levels AS (
    SELECT r.*, x.all_sources, y.all_payers, z.period, CAST(date_trunc(z.period, month) AS DATE) AS period_start
    FROM r, (VALUES (0), (1)) x(all_sources), (VALUES (0), (1)) y(all_payers),
         (VALUES ('month'), ('quarter'), ('year')) z(period)
)
SELECT population_id, all_sources, CASE WHEN all_sources = 0 THEN s END AS source_description, all_payers,
       CASE WHEN all_payers = 0 THEN q END AS payer, period, period_start,
       count(DISTINCT empi_id) FILTER (benefit_type ILIKE '%medical%') AS medical_members,
       count(DISTINCT empi_id) FILTER (benefit_type ILIKE '%pharmacy%') AS pharmacy_members,
       count(DISTINCT (empi_id, month)) FILTER (benefit_type ILIKE '%medical%') AS medical_member_months,
       count(DISTINCT (empi_id, month)) FILTER (benefit_type ILIKE '%pharmacy%') AS pharmacy_member_months
FROM levels GROUP BY 1, 2, 3, 4, 5, 6, 7
