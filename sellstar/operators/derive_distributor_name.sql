SELECT tier1_partnername, distributor,
       upper(substr(coalesce(tier1_partnername, distributor), 1, 255)) AS distributor_name
FROM (SELECT DISTINCT tier1_partnername, distributor FROM sellout_raw) d
