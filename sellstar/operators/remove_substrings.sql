SELECT
    replace(replace(replace(tier2_partnercode, '.', ''), '/', ''), '-', '') AS tier2_partnercode,
    replace(replace(replace(endcustomer_code, '.', ''), '/', ''), '-', '') AS endcustomer_code,
    tier1_partnername, distributor, salestype, salesdate, invoice_number, "PN", qty, projeto,
    type, week, file_name, load_ts
FROM sellout_raw
