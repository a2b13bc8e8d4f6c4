-- Per Rx claim of the window, each distinct day gap back to its member's professional
-- claims (gap >= 0) with the claims at that gap; one NULL-gap row when the member key has
-- no professional claim at all.
WITH rx AS (
    <<rx_claims_in_window>>
), p AS (
    <<professional_claims_in_window>>
)
SELECT rx.source_description, rx.population_id, rx.claim_uid AS rx_claim, rx.empi_id,
       rx.rx_incurred_from_date,
       CAST(date_diff('day', p.p_incurred_from_date, rx.rx_incurred_from_date) AS INTEGER)
           AS date_diff,
       CAST(count(*) AS BIGINT) AS p_claim_count
FROM rx
JOIN p ON rx.empi_id = p.empi_id AND rx.population_id = p.population_id
      AND rx.source_description = p.source_description
WHERE p.p_incurred_from_date <= rx.rx_incurred_from_date
GROUP BY 1, 2, 3, 4, 5, 6
UNION ALL
SELECT rx.source_description, rx.population_id, rx.claim_uid, rx.empi_id,
       rx.rx_incurred_from_date, CAST(NULL AS INTEGER), CAST(0 AS BIGINT)
FROM rx
WHERE NOT EXISTS (SELECT 1 FROM p
                  WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
                    AND p.source_description = rx.source_description)
