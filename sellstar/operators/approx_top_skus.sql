-- uses: build_silver
SELECT sku, count(*) AS n_rows
FROM build_silver WHERE sku IS NOT NULL
GROUP BY sku
ORDER BY n_rows DESC, sku ASC
LIMIT 20
