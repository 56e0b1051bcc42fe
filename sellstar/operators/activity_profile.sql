-- uses: flatten_company_json
SELECT code, min(cnae) AS text, count(DISTINCT request_cnpj) AS n_companies
FROM flatten_company_json GROUP BY code
