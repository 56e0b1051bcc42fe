SELECT
    regexp_replace(tier2_partnercode, '[^0-9]', '', 'g') AS tier2_partnercode,
    regexp_replace(endcustomer_code, '[^0-9]', '', 'g') AS endcustomer_code,
    tier1_partnername, distributor,
    salestype AS sales_type, salesdate AS sales_date, invoice_number AS nf_number, "PN" AS sku,
    qty, projeto, type, week, file_name, load_ts
FROM sellout_raw
