-- uses: registry_parsed
SELECT request_cnpj,
       CASE WHEN json_type(body, '$.cnpj') IS NULL THEN '' ELSE body->>'$.cnpj' END AS cnpj,
       coalesce(body->>'$.atividade_principal[0].text', '') AS cnae_principal,
       coalesce(body->>'$.atividade_principal[0].code', '') AS code_cnae_principal,
       coalesce(item->>'$.code', '') AS code_cnae_sec,
       coalesce(item->>'$.text', '') AS text
FROM (
    SELECT request_cnpj, body, unnest(CAST(json_extract(body, '$.atividades_secundarias') AS JSON[])) AS item
    FROM registry_parsed
    WHERE status IN ('ok', 'rejected')
      AND json_type(body, '$.atividades_secundarias') = 'ARRAY'
) x
