-- uses: build_silver
WITH per_row AS (
    SELECT DISTINCT rid, cnpj FROM (
        SELECT row_number() OVER () AS rid, cnpj_revenda, endcustomer_code FROM build_silver
    ) s, LATERAL (SELECT unnest([cnpj_revenda, endcustomer_code]) AS cnpj) u
    WHERE cnpj IS NOT NULL
),
counts AS (SELECT cnpj, count(*) AS n_rows FROM per_row GROUP BY cnpj),
checked AS (
    SELECT cnpj, n_rows,
           CASE WHEN regexp_full_match(cnpj, '[0-9]{14}') THEN substr(cnpj, 13, 2) = (CASE WHEN r1 < 2 THEN '0' ELSE CAST(11 - r1 AS VARCHAR) END || CASE WHEN r2 < 2 THEN '0' ELSE CAST(11 - r2 AS VARCHAR) END) ELSE false END AS is_valid
    FROM (SELECT cnpj, n_rows, cnpj AS c, (5*TRY_CAST(substr(c,1,1) AS INT)+4*TRY_CAST(substr(c,2,1) AS INT)+3*TRY_CAST(substr(c,3,1) AS INT)+2*TRY_CAST(substr(c,4,1) AS INT)+9*TRY_CAST(substr(c,5,1) AS INT)+8*TRY_CAST(substr(c,6,1) AS INT)+7*TRY_CAST(substr(c,7,1) AS INT)+6*TRY_CAST(substr(c,8,1) AS INT)+5*TRY_CAST(substr(c,9,1) AS INT)+4*TRY_CAST(substr(c,10,1) AS INT)+3*TRY_CAST(substr(c,11,1) AS INT)+2*TRY_CAST(substr(c,12,1) AS INT)) % 11 AS r1, (6*TRY_CAST(substr(c,1,1) AS INT)+5*TRY_CAST(substr(c,2,1) AS INT)+4*TRY_CAST(substr(c,3,1) AS INT)+3*TRY_CAST(substr(c,4,1) AS INT)+2*TRY_CAST(substr(c,5,1) AS INT)+9*TRY_CAST(substr(c,6,1) AS INT)+8*TRY_CAST(substr(c,7,1) AS INT)+7*TRY_CAST(substr(c,8,1) AS INT)+6*TRY_CAST(substr(c,9,1) AS INT)+5*TRY_CAST(substr(c,10,1) AS INT)+4*TRY_CAST(substr(c,11,1) AS INT)+3*TRY_CAST(substr(c,12,1) AS INT)+2*TRY_CAST(substr(c,13,1) AS INT)) % 11 AS r2 FROM counts) x
)
SELECT cnpj,
       CASE WHEN cnpj = '' THEN 'empty'
            WHEN regexp_full_match(cnpj, '[0-9]{11}') THEN 'person'
            WHEN length(cnpj) <> 14 THEN 'length'
            ELSE 'check_digits' END AS reason,
       n_rows
FROM checked WHERE NOT is_valid
