-- uses: build_silver
SELECT 'reseller' AS role, cnpj_revenda AS key FROM build_silver WHERE cnpj_revenda IS NOT NULL
UNION ALL
SELECT 'end_customer', endcustomer_code FROM build_silver WHERE endcustomer_code IS NOT NULL
UNION ALL
SELECT 'product', sku FROM build_silver WHERE sku IS NOT NULL
