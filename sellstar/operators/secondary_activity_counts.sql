-- uses: explode_secondary_activities
SELECT code_cnae_sec, count(*) AS n_rows, count(DISTINCT request_cnpj) AS n_companies
FROM explode_secondary_activities GROUP BY code_cnae_sec
