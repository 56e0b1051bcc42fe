SELECT file_name, load_ts, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeated
FROM (
    SELECT tier2_partnercode, endcustomer_code, tier1_partnername, distributor, salestype, salesdate,
           invoice_number, "PN", qty, projeto, type, week, file_name, load_ts, count(*) AS n
    FROM sellout_raw
    GROUP BY ALL
) lines
GROUP BY file_name, load_ts
