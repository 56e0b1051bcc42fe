SELECT tier2_partnercode, endcustomer_code,
       substr(coalesce(regexp_replace(tier2_partnercode, '[^0-9]', '', 'g'),
                       regexp_replace(endcustomer_code, '[^0-9]', '', 'g')), 1, 50) AS cnpj_revenda
FROM (SELECT DISTINCT tier2_partnercode, endcustomer_code FROM sellout_raw) d
