SELECT * FROM sellout_raw
WHERE lower(strip_accents(rtrim(substr(type, 1, 50)))) IN ('lfd', 'mon', 'mobile', 'note pc', 'tablet', 'ctv')
