-- uses: registry_parsed
SELECT request_cnpj,
       coalesce(body->>'$.atividade_principal[0].code', '') AS code,
       coalesce(body->>'$.atividade_principal[0].text', '') AS text
FROM registry_parsed
WHERE status = 'ok'
