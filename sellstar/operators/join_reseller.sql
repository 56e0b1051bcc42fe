-- uses: build_silver, company_by_key
SELECT s.cnpj_revenda, c.cnpj_id
FROM (SELECT DISTINCT cnpj_revenda FROM build_silver) s
LEFT JOIN company_by_key c ON lower(strip_accents(rtrim(s.cnpj_revenda))) = c.k
