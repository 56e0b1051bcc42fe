-- uses: build_silver
SELECT load_ts, CAST(floor(datediff('day', sales_date, CAST(load_ts AS DATE)) / 7) AS INTEGER) AS lag_weeks,
       count(*) AS n_rows
FROM build_silver GROUP BY 1, 2
