-- Licences whose valid legacy candidate dates disagree, with the range of dates offered.
SELECT license_id, min(st_received_date) AS earliest_date, max(st_received_date) AS latest_date,
       CAST(count(DISTINCT st_received_date) AS BIGINT) AS date_count
FROM (
    <<received_date_candidates>>
) c
WHERE st_received_date IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT st_received_date) > 1
