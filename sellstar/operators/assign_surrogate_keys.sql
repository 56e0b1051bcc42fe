-- uses: split_valid_tax_ids
WITH ids AS (SELECT DISTINCT cnpj FROM split_valid_tax_ids WHERE is_valid),
numbered AS (
    SELECT cnpj, (SELECT coalesce(max(cnpj_id), 0) FROM dim_company) + row_number() OVER (ORDER BY cnpj) AS cnpj_id,
           substr(cnpj, 1, 8) AS group_number
    FROM ids
),
known AS (SELECT group_number, min(group_id) AS group_id FROM dim_company_group GROUP BY group_number),
new_groups AS (
    SELECT group_number, (SELECT coalesce(max(group_id), 0) FROM dim_company_group) + row_number() OVER (ORDER BY group_number) AS group_id
    FROM (SELECT DISTINCT group_number FROM numbered WHERE group_number NOT IN (SELECT group_number FROM known)) g
)
SELECT n.cnpj, n.cnpj_id, n.group_number, coalesce(k.group_id, g.group_id) AS group_id
FROM numbered n
LEFT JOIN known k ON k.group_number = n.group_number
LEFT JOIN new_groups g ON g.group_number = n.group_number
