SELECT request_cnpj, body,
       CASE
           WHEN body IS NULL OR NOT json_valid(body) THEN 'failed'
           WHEN json_type(body) <> 'OBJECT' THEN 'failed'
           WHEN body->>'$.status' = 'OK' THEN 'ok'
           ELSE 'rejected'
       END AS status
FROM registry_responses
