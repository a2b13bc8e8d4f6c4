-- Paid totals per source and incurred month as known at two closing dates.
WITH v AS (
    SELECT population_id AS p, claim_id, n, claim_uid, source_description AS s, incurred_from_month_id AS m, total_paid_charge AS paid
    FROM ph_f_claim, (VALUES (1, DATE '2022-01-01'), (2, DATE '2022-04-01')) d(n, after)
    WHERE load_ts < after
    QUALIFY row_number() OVER (PARTITION BY population_id, claim_id, n ORDER BY load_ts DESC, claim_uid DESC) = 1
        AND (claim_status = 'A' OR claim_status IS NULL)
), pairs AS (
    SELECT coalesce(a.p, b.p) AS p, coalesce(a.s, b.s) AS s, coalesce(a.m, b.m) AS m,
           a.claim_uid AS u1, b.claim_uid AS u2, a.paid AS p1, b.paid AS p2
    FROM (SELECT * FROM v WHERE n = 1) a FULL JOIN (SELECT * FROM v WHERE n = 2) b
      ON a.p = b.p AND a.claim_id = b.claim_id AND a.s IS NOT DISTINCT FROM b.s AND a.m = b.m
)
SELECT p AS population_id, s AS source_description, m AS incurred_from_month_id,
       coalesce(sum(p1), 0) AS first_paid, coalesce(sum(p2), 0) AS second_paid,
       count(*) FILTER (u1 IS NULL) AS added_claims, count(*) FILTER (u2 IS NULL) AS withdrawn_claims,
       count(*) FILTER (u1 <> u2) AS revised_claims
FROM pairs GROUP BY 1, 2, 3
