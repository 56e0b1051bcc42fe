-- uses: accepted_missing_batch
WITH upd AS (
    SELECT root, nome, fantasia FROM (
        SELECT substr(company_key, 1, 8) AS root, company_key, nome, fantasia,
               row_number() OVER (PARTITION BY substr(company_key, 1, 8)
                                  ORDER BY company_key DESC, nome DESC NULLS LAST, fantasia DESC NULLS LAST) AS rn
        FROM accepted_missing_batch
    ) r WHERE rn = 1
),
new_roots AS (
    SELECT root, nome, fantasia,
           (SELECT coalesce(max(group_id), 0) FROM dim_company_group) + row_number() OVER (ORDER BY root) AS group_id
    FROM upd WHERE root NOT IN (SELECT group_number FROM dim_company_group)
)
SELECT g.group_id, g.group_number,
       CASE WHEN u.root IS NOT NULL THEN u.nome ELSE g.legal_name END AS legal_name,
       CASE WHEN u.root IS NOT NULL THEN u.fantasia ELSE g.brand_name END AS brand_name,
       CASE WHEN u.root IS NOT NULL THEN TIMESTAMP '2025-01-13 00:00:00' ELSE g.creation_date END AS creation_date,
       CASE WHEN u.root IS NOT NULL THEN TIMESTAMP '2025-01-13 00:00:00' ELSE g.update_date END AS update_date
FROM dim_company_group g LEFT JOIN upd u ON u.root = g.group_number
UNION ALL
SELECT group_id, root, nome, fantasia, TIMESTAMP '2025-01-13 00:00:00', TIMESTAMP '2025-01-13 00:00:00'
FROM new_roots
