SELECT 'company' AS dimension, min(cnpj) AS key, count(*) AS n_rows, CAST(min(cnpj_id) AS VARCHAR) AS kept_id
FROM dim_company WHERE cnpj IS NOT NULL GROUP BY lower(strip_accents(rtrim(cnpj))) HAVING count(*) >= 2
UNION ALL
SELECT 'product', min(sku), count(*), min(product_id)
FROM dim_product WHERE sku IS NOT NULL GROUP BY lower(strip_accents(rtrim(sku))) HAVING count(*) >= 2
UNION ALL
SELECT 'distributor', min(name), count(*), CAST(min(distributor_id) AS VARCHAR)
FROM dim_distributor WHERE name IS NOT NULL GROUP BY lower(strip_accents(rtrim(name))) HAVING count(*) >= 2
