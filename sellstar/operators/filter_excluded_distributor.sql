SELECT * FROM sellout_raw
WHERE upper(substr(coalesce(tier1_partnername, distributor), 1, 255)) IS NOT NULL
  AND lower(strip_accents(rtrim(upper(substr(coalesce(tier1_partnername, distributor), 1, 255)))))
      <> lower(strip_accents(rtrim('OWN_BRANDSHOP')))
