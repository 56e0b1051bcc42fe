SELECT salesdate,
       CASE WHEN TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS BIGINT) <= 2958465
            THEN CAST(DATE '1899-12-30' + TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS INTEGER) AS DATE)
       END AS sales_date
FROM (SELECT DISTINCT salesdate FROM sellout_raw WHERE regexp_full_match(salesdate, '[0-9]+(\.[0-9]+)?')) d
