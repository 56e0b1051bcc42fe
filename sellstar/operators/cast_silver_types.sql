-- uses: silver_typed
SELECT file_name, load_ts, tier2_partnercode, endcustomer_code, sales_type, nf_number, sku, qty,
       projeto, type, week
FROM silver_typed
