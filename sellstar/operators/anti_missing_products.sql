-- uses: distinct_skus, product_by_key
SELECT s.sku FROM distinct_skus s
WHERE NOT EXISTS (SELECT 1 FROM product_by_key p WHERE p.k = lower(strip_accents(rtrim(s.sku))))
