-- uses: build_silver
SELECT DISTINCT sales_date, nf_number, distributor_name, sku, qty, business_key
FROM build_silver
