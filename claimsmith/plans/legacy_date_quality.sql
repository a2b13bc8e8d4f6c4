-- Legacy received-date rows and distinct legacy ids per legacy table and kind of raw text.
SELECT legacy_table, raw_kind, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT pridno) AS BIGINT) AS distinct_ids
FROM (
    <<legacy_date_parse>>
) d
GROUP BY 1, 2
