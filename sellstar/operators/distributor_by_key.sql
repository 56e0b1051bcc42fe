SELECT lower(strip_accents(rtrim(name))) AS k, min(distributor_id) AS distributor_id
FROM dim_distributor WHERE name IS NOT NULL GROUP BY 1
