-- uses: split_valid_tax_ids
SELECT v.cnpj AS request_cnpj, max(r.body) AS body
FROM split_valid_tax_ids v
LEFT JOIN registry_responses r ON r.request_cnpj = v.cnpj
WHERE v.is_valid
GROUP BY v.cnpj
