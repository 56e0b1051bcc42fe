-- uses: registry_parsed
SELECT request_cnpj, status,
       CASE WHEN status IN ('ok', 'rejected') THEN body->>'$.cnpj' END AS doc_cnpj
FROM registry_parsed
