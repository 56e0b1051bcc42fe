-- uses: product_batch_missing
SELECT d.product_id, coalesce(b.sku, d.sku) AS sku, d.model
FROM dim_product d LEFT JOIN product_batch_missing b ON b.product_id = d.product_id
UNION ALL
SELECT b.product_id, b.sku, b.model FROM product_batch_missing b
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = b.product_id)
