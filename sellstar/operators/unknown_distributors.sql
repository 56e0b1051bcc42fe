-- uses: build_silver, distributor_by_key
SELECT s.distributor_name, count(*) AS n_rows, CAST(sum(s.qty) AS DECIMAL(28, 2)) AS qty
FROM build_silver s
LEFT JOIN distributor_by_key d ON lower(strip_accents(rtrim(s.distributor_name))) = d.k
WHERE d.distributor_id IS NULL
GROUP BY s.distributor_name
