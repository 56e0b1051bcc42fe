SELECT
    substr(file_name, 1, 255) AS file_name,
    CAST(strptime(load_ts, '%Y-%m-%d') AS TIMESTAMP) AS load_ts,
    substr(regexp_replace(tier2_partnercode, '[^0-9]', '', 'g'), 1, 50) AS tier2_partnercode,
    substr(regexp_replace(endcustomer_code, '[^0-9]', '', 'g'), 1, 50) AS endcustomer_code,
    upper(substr(coalesce(tier1_partnername, distributor), 1, 255)) AS distributor_name,
    substr(salestype, 1, 50) AS sales_type,
    CASE
        WHEN regexp_full_match(salesdate, '[0-9]+(\.[0-9]+)?') THEN
            CASE WHEN TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS BIGINT) <= 2958465
                 THEN CAST(DATE '1899-12-30' + TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS INTEGER) AS DATE)
            END
        WHEN regexp_full_match(salesdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(salesdate, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(salesdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(salesdate, '%d/%m/%Y') AS DATE)
    END AS sales_date,
    substr(invoice_number, 1, 50) AS nf_number,
    substr("PN", 1, 50) AS sku,
    CASE WHEN regexp_full_match(qty, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(round(TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
    END AS qty,
    substr(coalesce(regexp_replace(tier2_partnercode, '[^0-9]', '', 'g'),
                    regexp_replace(endcustomer_code, '[^0-9]', '', 'g')), 1, 50) AS cnpj_revenda,
    substr(projeto, 1, 100) AS projeto,
    substr(type, 1, 50) AS type,
    substr(week, 1, 20) AS week,
    salesdate AS src_salesdate,
    qty AS src_qty
FROM sellout_raw
