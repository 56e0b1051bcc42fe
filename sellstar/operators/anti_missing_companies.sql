-- uses: union_distinct_tax_ids, company_by_key
SELECT u.cnpj FROM union_distinct_tax_ids u
WHERE NOT EXISTS (SELECT 1 FROM company_by_key c WHERE c.k = lower(strip_accents(rtrim(u.cnpj))))
