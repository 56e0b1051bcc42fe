SELECT salesdate,
    CASE
        WHEN regexp_full_match(salesdate, '[0-9]+(\.[0-9]+)?') THEN
            CASE WHEN TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS BIGINT) <= 2958465
                 THEN CAST(DATE '1899-12-30' + TRY_CAST(regexp_extract(salesdate, '^([0-9]+)', 1) AS INTEGER) AS DATE)
            END
        WHEN regexp_full_match(salesdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(salesdate, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(salesdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(salesdate, '%d/%m/%Y') AS DATE)
    END AS sales_date
FROM (SELECT DISTINCT salesdate FROM sellout_raw WHERE salesdate IS NOT NULL) d
