-- Each distinct legacy licence-type description with the class description derived from
-- it: first word dropped, every ' Individual' deleted, empty text as NULL.
SELECT long_dscr,
       CASE WHEN trim(long_dscr) = 'Ind Adjust - Designate' THEN 'Adjust'
            ELSE nullif(replace(trim(regexp_replace(trim(long_dscr), '^\S*', '')),
                                ' Individual', ''), '') END AS license_class_desc
FROM (SELECT DISTINCT long_dscr FROM legacy_code WHERE cddmn_name = 'LIC_TYPE_CD') d
