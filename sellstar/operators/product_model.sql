-- uses: build_silver
SELECT sku, substr(sku, 1, 8) AS model
FROM (SELECT DISTINCT sku FROM build_silver WHERE sku IS NOT NULL) d
