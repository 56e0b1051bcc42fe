-- uses: silver_typed
SELECT
    file_name, load_ts, tier2_partnercode, endcustomer_code, distributor_name, sales_type,
    sales_date, nf_number, sku, qty, cnpj_revenda, projeto, type, week,
    md5(concat_ws('|', strftime(sales_date, '%Y-%m-%d'), nf_number, distributor_name, sku,
                  CAST(qty AS VARCHAR))) AS business_key
FROM silver_typed
WHERE distributor_name IS NOT NULL
  AND lower(strip_accents(rtrim(distributor_name))) <> lower(strip_accents(rtrim('OWN_BRANDSHOP')))
  AND lower(strip_accents(rtrim(type))) IN ('lfd', 'mon', 'mobile', 'note pc', 'tablet', 'ctv')
