-- uses: enrich_companies
SELECT coalesce(regexp_replace(cnpj, '[^0-9]', '', 'g'), request_cnpj) AS company_key,
       nome, fantasia, uf, situacao
FROM enrich_companies
WHERE outcome = 'ok'
