-- Rx-to-professional look-back shares for every population at once: the standard
-- statement without the population conditions; matches keep population equal.
WITH rx AS (
    SELECT DISTINCT source_description, population_id, claim_uid, form_type, empi_id,
           incurred_from_date AS rx_incurred_from_date
    FROM ph_f_claim
    WHERE form_type = 'Rx'
      AND incurred_from_date BETWEEN DATE '2019-12-31' AND DATE '2021-12-31'
), p AS (
    SELECT DISTINCT source_description, population_id, claim_uid, form_type, empi_id,
           incurred_from_date AS p_incurred_from_date
    FROM ph_f_claim
    WHERE form_type = 'P'
      AND incurred_from_date BETWEEN DATE '2018-12-31' AND DATE '2021-12-31'
), gaps AS (
    SELECT rx.source_description, rx.population_id, rx.claim_uid,
           date_diff('day', p.p_incurred_from_date, rx.rx_incurred_from_date) AS date_diff
    FROM rx
    JOIN p ON rx.empi_id = p.empi_id AND rx.population_id = p.population_id
          AND rx.source_description = p.source_description
    WHERE p.p_incurred_from_date <= rx.rx_incurred_from_date
    GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT rx.source_description, rx.population_id, rx.claim_uid, NULL
    FROM rx
    WHERE NOT EXISTS (SELECT 1 FROM p
                      WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
                        AND p.source_description = rx.source_description)
), counts AS (
    SELECT source_description, population_id,
           count(*) FILTER (WHERE date_diff BETWEEN 0 AND 365) AS w,
           count(*) FILTER (WHERE date_diff > 365) AS b,
           count(*) FILTER (WHERE date_diff IS NULL) AS n,
           count(*) AS t
    FROM gaps
    GROUP BY 1, 2
)
SELECT source_description, population_id,
       ((200 * w + t) // (2 * t)) / 100.0 AS within_year_perc,
       ((200 * b + t) // (2 * t)) / 100.0 AS not_within_year_perc,
       ((200 * n + t) // (2 * t)) / 100.0 AS no_p_claim_perc,
       CAST(t AS BIGINT) AS total_p_claims
FROM counts
