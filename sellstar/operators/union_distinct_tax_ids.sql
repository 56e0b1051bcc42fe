-- uses: build_silver
SELECT cnpj_revenda AS cnpj FROM build_silver WHERE cnpj_revenda IS NOT NULL
UNION
SELECT endcustomer_code FROM build_silver WHERE endcustomer_code IS NOT NULL
