SELECT tier2_partnercode, substr(regexp_replace(tier2_partnercode, '[^0-9]', '', 'g'), 1, 8) AS root
FROM (SELECT DISTINCT tier2_partnercode FROM sellout_raw WHERE tier2_partnercode IS NOT NULL) d
