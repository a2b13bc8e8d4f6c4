-- Each claim version's header paid amount beside the paid total of every service line of
-- its claim id (any population, source, member or status).
WITH h AS (
    SELECT DISTINCT claim_uid, claim_id, total_paid_charge FROM ph_f_claim
), l AS (
    SELECT claim_id, sum(paid_amount) AS paid, count(*) AS n
    FROM ph_f_claim_detail
    GROUP BY 1
)
SELECT h.claim_uid, h.claim_id, h.total_paid_charge AS header_paid,
       CAST(l.paid AS DECIMAL(38, 2)) AS line_paid,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_rows,
       CAST(h.total_paid_charge - l.paid AS DECIMAL(38, 2)) AS paid_difference
FROM h
LEFT JOIN l ON l.claim_id = h.claim_id
