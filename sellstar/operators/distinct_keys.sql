-- uses: build_silver, distinct_skus
SELECT DISTINCT 'reseller' AS role, cnpj_revenda AS key FROM build_silver WHERE cnpj_revenda IS NOT NULL
UNION ALL
SELECT DISTINCT 'end_customer', endcustomer_code FROM build_silver WHERE endcustomer_code IS NOT NULL
UNION ALL
SELECT 'sku', sku FROM distinct_skus
