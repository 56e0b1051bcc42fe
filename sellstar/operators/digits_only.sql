SELECT value, regexp_replace(value, '[^0-9]', '', 'g') AS digits
FROM (
    SELECT tier2_partnercode AS value FROM sellout_raw WHERE tier2_partnercode IS NOT NULL
    UNION
    SELECT endcustomer_code FROM sellout_raw WHERE endcustomer_code IS NOT NULL
) v
