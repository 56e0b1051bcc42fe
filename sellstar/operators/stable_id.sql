SELECT sku, 'PROD_' || substr(sha256(lower(regexp_replace(array_to_string(string_split(sku, ''), '|'), '^\s+|\s+$', '', 'g'))), 1, 10) AS product_id
FROM (SELECT DISTINCT "PN" AS sku FROM sellout_raw WHERE "PN" IS NOT NULL) d
