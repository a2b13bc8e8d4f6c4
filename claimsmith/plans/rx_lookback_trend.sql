-- Rx-to-professional look-back shares per source, population and Rx claim month, standard
-- run: the gap rows of the look-back check, grouped by the month of the Rx claim.
WITH rx AS (
    <<rx_claims_in_window>>
), p AS (
    <<professional_claims_in_window>>
), gaps AS (
    SELECT rx.source_description, rx.population_id, rx.claim_uid, rx.rx_incurred_from_date,
           date_diff('day', p.p_incurred_from_date, rx.rx_incurred_from_date) AS date_diff
    FROM rx
    JOIN p ON rx.empi_id = p.empi_id AND rx.population_id = p.population_id
          AND rx.source_description = p.source_description
    WHERE p.p_incurred_from_date <= rx.rx_incurred_from_date
    GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT rx.source_description, rx.population_id, rx.claim_uid, rx.rx_incurred_from_date, NULL
    FROM rx
    WHERE NOT EXISTS (SELECT 1 FROM p
                      WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
                        AND p.source_description = rx.source_description)
), counts AS (
    SELECT source_description, population_id,
           CAST(date_trunc('month', rx_incurred_from_date) AS DATE) AS rx_month,
           count(*) FILTER (WHERE date_diff BETWEEN 0 AND 365) AS w,
           count(*) FILTER (WHERE date_diff > 365) AS b,
           count(*) FILTER (WHERE date_diff IS NULL) AS n,
           count(*) AS t
    FROM gaps
    GROUP BY 1, 2, 3
)
SELECT source_description, population_id, rx_month,
       ((200 * w + t) // (2 * t)) / 100.0 AS within_year_perc,
       ((200 * b + t) // (2 * t)) / 100.0 AS not_within_year_perc,
       ((200 * n + t) // (2 * t)) / 100.0 AS no_p_claim_perc,
       CAST(t AS BIGINT) AS total_p_claims
FROM counts
