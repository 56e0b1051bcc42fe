-- uses: distinct_skus
SELECT product_id, min(sku) AS sku, substr(min(sku), 1, 8) AS model
FROM (
    SELECT sku, 'PROD_' || substr(sha256(lower(regexp_replace(array_to_string(string_split(sku, ''), '|'), '^\s+|\s+$', '', 'g'))), 1, 10) AS product_id
    FROM distinct_skus
) s
GROUP BY product_id
