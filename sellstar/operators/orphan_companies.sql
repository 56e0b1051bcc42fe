SELECT cnpj_id, group_id, cnpj FROM dim_company c
WHERE group_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_company_group g WHERE g.group_id = c.group_id)
