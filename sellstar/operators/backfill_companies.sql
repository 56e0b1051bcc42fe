-- uses: accepted_missing_batch, backfill_company_groups
WITH upd AS (
    SELECT company_key, nome, fantasia, uf, situacao FROM (
        SELECT *, row_number() OVER (PARTITION BY company_key
                                     ORDER BY nome DESC NULLS LAST, fantasia DESC NULLS LAST,
                                              uf DESC NULLS LAST, situacao DESC NULLS LAST) AS rn
        FROM accepted_missing_batch
    ) r WHERE rn = 1
),
new_keys AS (
    SELECT u.*, (SELECT coalesce(max(cnpj_id), 0) FROM dim_company) + row_number() OVER (ORDER BY company_key) AS cnpj_id
    FROM upd u WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE rtrim(d.cnpj) = u.company_key)
),
grp AS (SELECT group_number, min(group_id) AS group_id FROM backfill_company_groups GROUP BY group_number)
SELECT d.cnpj_id, d.group_id, d.cnpj,
       CASE WHEN u.company_key IS NOT NULL THEN u.nome ELSE d.legal_name END AS legal_name,
       CASE WHEN u.company_key IS NOT NULL THEN u.fantasia ELSE d.brand_name END AS brand_name,
       CASE WHEN u.company_key IS NOT NULL THEN u.uf ELSE d.uf END AS uf,
       CASE WHEN u.company_key IS NOT NULL THEN u.situacao ELSE d.sefaz_register_status END AS sefaz_register_status,
       CASE WHEN u.company_key IS NOT NULL THEN TIMESTAMP '2025-01-13 00:00:00' ELSE d.creation_date END AS creation_date,
       CASE WHEN u.company_key IS NOT NULL THEN TIMESTAMP '2025-01-13 00:00:00' ELSE d.update_date END AS update_date
FROM dim_company d LEFT JOIN upd u ON rtrim(d.cnpj) = u.company_key
UNION ALL
SELECT n.cnpj_id, g.group_id, n.company_key, n.nome, n.fantasia, n.uf, n.situacao,
       TIMESTAMP '2025-01-13 00:00:00', TIMESTAMP '2025-01-13 00:00:00'
FROM new_keys n LEFT JOIN grp g ON g.group_number = substr(n.company_key, 1, 8)
