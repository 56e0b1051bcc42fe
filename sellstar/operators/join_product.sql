-- uses: build_silver, product_by_key
SELECT s.sku, p.product_id
FROM (SELECT DISTINCT sku FROM build_silver) s
LEFT JOIN product_by_key p ON lower(strip_accents(rtrim(s.sku))) = p.k
