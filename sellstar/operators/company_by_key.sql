SELECT lower(strip_accents(rtrim(cnpj))) AS k, min(cnpj_id) AS cnpj_id
FROM dim_company WHERE cnpj IS NOT NULL GROUP BY 1
