-- uses: build_silver, company_by_key
SELECT s.endcustomer_code, c.cnpj_id AS endcustomer_cnpj_id
FROM (SELECT DISTINCT endcustomer_code FROM build_silver) s
LEFT JOIN company_by_key c
  ON s.endcustomer_code <> '' AND lower(strip_accents(rtrim(s.endcustomer_code))) = c.k
