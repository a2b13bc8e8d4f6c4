-- Each legacy received-date row with its strict yyyyMMdd reading and the kind of raw text.
WITH parsed AS (
    SELECT pridno, legacy_table, received_raw,
           CASE WHEN regexp_full_match(received_raw, '[0-9]{8}')
                THEN CAST(try_strptime(received_raw, '%Y%m%d') AS DATE) END AS received_date
    FROM legacy_received
)
SELECT pridno, legacy_table, received_raw, received_date,
       CASE WHEN received_raw IS NULL THEN 'missing'
            WHEN received_raw = '00000000' THEN 'unknown'
            WHEN received_date IS NOT NULL THEN 'valid'
            ELSE 'malformed' END AS raw_kind
FROM parsed
