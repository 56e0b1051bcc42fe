-- uses: build_silver
WITH spellings AS (
    SELECT sku FROM build_silver WHERE sku IS NOT NULL
    UNION
    SELECT sku FROM dim_product WHERE sku IS NOT NULL
),
ids AS (
    SELECT lower(strip_accents(rtrim(sku))) AS k, sku,
           'PROD_' || substr(sha256(lower(regexp_replace(array_to_string(string_split(sku, ''), '|'), '^\s+|\s+$', '', 'g'))), 1, 10) AS product_id
    FROM spellings
)
SELECT min(sku) AS sku, count(DISTINCT product_id) AS n_ids, list_sort(list(DISTINCT product_id)) AS product_ids
FROM ids GROUP BY k HAVING count(DISTINCT product_id) >= 2
