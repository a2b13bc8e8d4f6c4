-- Licences the backfill (malformed dates set aside) would fill: the earliest valid
-- candidate date and the number of distinct valid candidate dates.
SELECT license_id, min(st_received_date) AS new_received_date,
       CAST(count(DISTINCT st_received_date) AS BIGINT) AS candidate_dates
FROM (
    <<received_date_candidates>>
) c
WHERE st_received_date IS NOT NULL
GROUP BY 1
