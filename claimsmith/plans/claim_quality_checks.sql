-- How many claim versions of each source fail each check.
WITH c AS (
    SELECT DISTINCT ON (claim_uid) *, count(*) OVER (PARTITION BY claim_uid) AS n FROM ph_f_claim
), j AS (
    SELECT c.*, population_id AS p, source_description AS s, empi_id AS e,
           EXISTS (SELECT 1 FROM ph_f_claim_detail d WHERE d.population_id = c.population_id AND d.claim_id = c.claim_id) AS lines,
           EXISTS (SELECT 1 FROM ph_f_claim_detail d WHERE d.population_id = c.population_id AND d.claim_id = c.claim_id
                     AND d.empi_id = c.empi_id AND d.source_description = c.source_description) AS own
    FROM c
), f AS (
    SELECT p, s, unnest([
        {'k': 'repeated', 'bad': n > 1},
        {'k': 'member', 'bad': e IS NULL OR e = '00000000-0000-0000-0000-000000000000'},
        {'k': 'form', 'bad': form_type IS NULL OR form_type NOT IN ('I', 'P', 'Rx')},
        {'k': 'paid_date', 'bad': paid_date IS NULL OR paid_date < incurred_from_date},
        {'k': 'amount', 'bad': total_paid_charge IS NULL OR total_billed_charge IS NULL OR adjudicated_payer_allowed_amount IS NULL},
        {'k': 'no_lines', 'bad': NOT lines},
        {'k': 'other_lines', 'bad': lines AND NOT own}]) AS x
    FROM j
)
SELECT p AS population_id, s AS source_description, x.k AS check_name, count(*) AS checked_claims,
       count(*) FILTER (x.bad) AS failed_claims, count(*) FILTER (x.bad) / count(*) AS failed_share
FROM f GROUP BY 1, 2, 3
