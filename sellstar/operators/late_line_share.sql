-- uses: build_silver
SELECT load_ts, count(*) AS n_lines, count(sales_date) AS n_dated,
       count(*) FILTER (WHERE floor(datediff('day', sales_date, CAST(load_ts AS DATE)) / 7) > 8) AS n_late,
       CASE WHEN count(sales_date) > 0
            THEN CAST(count(*) FILTER (WHERE floor(datediff('day', sales_date, CAST(load_ts AS DATE)) / 7) > 8) AS DOUBLE) / count(sales_date)
       END AS late_share
FROM build_silver GROUP BY load_ts
