-- Licence classes jurisdiction 37 lacks: crosswalk rows whose class the jurisdiction does
-- not have (NULL classes kept), merged per class, description and active flag.
WITH x AS (
    <<license_type_crosswalk>>
), d AS (
    <<license_description_cleanup>>
)
SELECT x.license_class, d.license_class_desc, x.isactive,
       min(x.beg_dte) AS eff_date, max(x.end_dte) AS term_date
FROM x
LEFT JOIN d ON d.long_dscr IS NOT DISTINCT FROM x.long_dscr
WHERE NOT EXISTS (SELECT 1 FROM license_class lc
                  WHERE lc.jurisdiction_id = 37 AND lc.license_class = x.license_class)
GROUP BY 1, 2, 3
