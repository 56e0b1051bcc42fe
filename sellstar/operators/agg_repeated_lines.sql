-- uses: build_silver
SELECT
    business_key,
    min(sales_type) AS sales_type,
    sales_date, nf_number, cnpj_revenda, sku, distributor_name, endcustomer_code,
    min(week) AS week,
    min(type) AS type,
    min(projeto) AS projeto,
    load_ts,
    CAST(sum(qty) AS DECIMAL(28, 2)) AS qty,
    file_name
FROM build_silver
GROUP BY business_key, sales_date, nf_number, cnpj_revenda, sku, load_ts, file_name,
         distributor_name, endcustomer_code,
         lower(strip_accents(rtrim(sales_type))), lower(strip_accents(rtrim(type))),
         lower(strip_accents(rtrim(projeto))), lower(strip_accents(rtrim(week)))
