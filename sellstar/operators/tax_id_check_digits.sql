SELECT cnpj, (CASE WHEN r1 < 2 THEN '0' ELSE CAST(11 - r1 AS VARCHAR) END || CASE WHEN r2 < 2 THEN '0' ELSE CAST(11 - r2 AS VARCHAR) END) AS expected, substr(cnpj, 13, 2) = (CASE WHEN r1 < 2 THEN '0' ELSE CAST(11 - r1 AS VARCHAR) END || CASE WHEN r2 < 2 THEN '0' ELSE CAST(11 - r2 AS VARCHAR) END) AS ok
FROM (
    SELECT c AS cnpj, c, (5*TRY_CAST(substr(c,1,1) AS INT)+4*TRY_CAST(substr(c,2,1) AS INT)+3*TRY_CAST(substr(c,3,1) AS INT)+2*TRY_CAST(substr(c,4,1) AS INT)+9*TRY_CAST(substr(c,5,1) AS INT)+8*TRY_CAST(substr(c,6,1) AS INT)+7*TRY_CAST(substr(c,7,1) AS INT)+6*TRY_CAST(substr(c,8,1) AS INT)+5*TRY_CAST(substr(c,9,1) AS INT)+4*TRY_CAST(substr(c,10,1) AS INT)+3*TRY_CAST(substr(c,11,1) AS INT)+2*TRY_CAST(substr(c,12,1) AS INT)) % 11 AS r1, (6*TRY_CAST(substr(c,1,1) AS INT)+5*TRY_CAST(substr(c,2,1) AS INT)+4*TRY_CAST(substr(c,3,1) AS INT)+3*TRY_CAST(substr(c,4,1) AS INT)+2*TRY_CAST(substr(c,5,1) AS INT)+9*TRY_CAST(substr(c,6,1) AS INT)+8*TRY_CAST(substr(c,7,1) AS INT)+7*TRY_CAST(substr(c,8,1) AS INT)+6*TRY_CAST(substr(c,9,1) AS INT)+5*TRY_CAST(substr(c,10,1) AS INT)+4*TRY_CAST(substr(c,11,1) AS INT)+3*TRY_CAST(substr(c,12,1) AS INT)+2*TRY_CAST(substr(c,13,1) AS INT)) % 11 AS r2
    FROM (
        SELECT regexp_replace(tier2_partnercode, '[^0-9]', '', 'g') AS c FROM sellout_raw
        UNION
        SELECT regexp_replace(endcustomer_code, '[^0-9]', '', 'g') FROM sellout_raw
    ) d
    WHERE length(c) = 14
) x
