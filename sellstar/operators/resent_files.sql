SELECT file_name, count(DISTINCT load_ts) AS n_loads, min(load_ts) AS first_load,
       max(load_ts) AS last_load, count(*) AS n_rows
FROM sellout_raw GROUP BY file_name HAVING count(DISTINCT load_ts) >= 2
