-- Rx claims of the window without a professional claim of their member key 0 to 365 days
-- before them, with the latest professional day on or before the claim, if any.
WITH rx AS (
    <<rx_claims_in_window>>
), p AS (
    <<professional_claims_in_window>>
)
SELECT rx.source_description, rx.population_id, rx.claim_uid, rx.empi_id,
       rx.rx_incurred_from_date,
       (SELECT max(p.p_incurred_from_date) FROM p
        WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
          AND p.source_description = rx.source_description
          AND p.p_incurred_from_date <= rx.rx_incurred_from_date) AS last_p_date
FROM rx
WHERE NOT EXISTS (SELECT 1 FROM p
                  WHERE p.empi_id = rx.empi_id AND p.population_id = rx.population_id
                    AND p.source_description = rx.source_description
                    AND date_diff('day', p.p_incurred_from_date, rx.rx_incurred_from_date)
                        BETWEEN 0 AND 365)
