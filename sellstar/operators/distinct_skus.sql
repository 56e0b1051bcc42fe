-- uses: build_silver
SELECT min(sku) AS sku, count(*) AS n_rows
FROM build_silver WHERE sku IS NOT NULL
GROUP BY lower(strip_accents(rtrim(sku)))
