SELECT lower(strip_accents(rtrim(sku))) AS k, min(product_id) AS product_id
FROM dim_product WHERE sku IS NOT NULL GROUP BY 1
