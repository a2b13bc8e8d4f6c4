-- Members per source and payer at the start and end of each month, and where the others came from
-- or went.
WITH h AS (
    SELECT DISTINCT population_id AS p, claim_source_description AS s, payer_name AS q, empi_id AS e, month
    FROM (<<payer_member_months>>) a
), m AS (
    SELECT CAST(unnest(generate_series(DATE '2020-02-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS m0
), c AS (
    SELECT p, s, q, e, m0, bool_or(month = m0) AS here, bool_or(month < m0) AS was_here
    FROM h JOIN m ON h.month = m.m0 OR h.month = m.m0 - INTERVAL 1 MONTH GROUP BY ALL
), k AS (
    SELECT *, bool_or(here) OVER w AS known, bool_or(was_here) OVER w AS was_known
    FROM c WINDOW w AS (PARTITION BY p, e, m0)
)
SELECT p AS population_id, s AS source_description, q AS payer, m0 AS month,
       count(*) FILTER (was_here) AS opening_members,
       count(*) FILTER (here AND NOT was_known) AS joined_members,
       count(*) FILTER (here AND NOT was_here AND was_known) AS moved_in_members,
       count(*) FILTER (was_here AND NOT known) AS left_members,
       count(*) FILTER (was_here AND NOT here AND known) AS moved_out_members,
       count(*) FILTER (here) AS closing_members
FROM k GROUP BY p, s, q, m0
