SELECT g.group_id, g.group_number, (SELECT count(*) FROM dim_company c WHERE c.group_id = g.group_id) AS n_companies
FROM dim_company_group g
