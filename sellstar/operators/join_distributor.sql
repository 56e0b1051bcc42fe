-- uses: build_silver, distributor_by_key
SELECT s.distributor_name, d.distributor_id
FROM (SELECT DISTINCT distributor_name FROM build_silver) s
LEFT JOIN distributor_by_key d ON lower(strip_accents(rtrim(s.distributor_name))) = d.k
