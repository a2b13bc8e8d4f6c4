-- Look-back shares counting each Rx claim once, by the latest professional claim of its
-- member key on or before it: within 365 days, earlier, or none.
WITH rx AS (
    <<rx_claims_in_window>>
), p AS (
    <<professional_claims_in_window>>
), nearest AS (
    SELECT rx.source_description, rx.population_id, rx.rx_incurred_from_date,
           (SELECT max(p.p_incurred_from_date) FROM p
            WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
              AND p.source_description = rx.source_description
              AND p.p_incurred_from_date <= rx.rx_incurred_from_date) AS last_p
    FROM rx
), counts AS (
    SELECT source_description, population_id,
           count(*) FILTER (WHERE date_diff('day', last_p, rx_incurred_from_date) <= 365) AS w,
           count(*) FILTER (WHERE date_diff('day', last_p, rx_incurred_from_date) > 365) AS b,
           count(*) FILTER (WHERE last_p IS NULL) AS n,
           count(*) AS t
    FROM nearest
    GROUP BY 1, 2
)
SELECT source_description, population_id,
       ((200 * w + t) // (2 * t)) / 100.0 AS within_year_perc,
       ((200 * b + t) // (2 * t)) / 100.0 AS not_within_year_perc,
       ((200 * n + t) // (2 * t)) / 100.0 AS no_p_claim_perc,
       CAST(t AS BIGINT) AS total_p_claims
FROM counts
