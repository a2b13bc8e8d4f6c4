-- Legacy licence-type codes with their licence class (trimmed, case-sensitive lookup) and
-- active flag (open-ended codes are active).
SELECT ddval_cd, long_dscr, beg_dte, end_dte,
       CASE trim(ddval_cd)
            WHEN 'BANR' THEN 'BB' WHEN 'AJ' THEN 'ADJ' WHEN 'BA' THEN 'BB'
            WHEN 'AJDHS' THEN 'ADJ' WHEN 'RPRDCR' THEN 'PRO' WHEN 'NPRDCR' THEN 'PRO'
            WHEN 'RPAJ' THEN 'PAD' WHEN 'NPAJ' THEN 'PAD' WHEN 'TRPRDCR' THEN 'TMP'
            WHEN 'RSL' THEN 'SLB' WHEN 'NSL' THEN 'SLB' WHEN 'LSEB' THEN 'LSB'
            WHEN 'LSEP' THEN 'LSP' WHEN 'MGA' THEN 'MGA' END AS license_class,
       CASE WHEN end_dte IS NULL THEN 'Y' ELSE 'N' END AS isactive
FROM legacy_code
WHERE cddmn_name = 'LIC_TYPE_CD'
