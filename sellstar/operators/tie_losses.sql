-- uses: agg_repeated_lines
SELECT business_key, count(*) AS n_tied,
       CAST(sum(CASE WHEN rn > 1 THEN qty END) AS DECIMAL(28, 2)) AS dropped_qty
FROM (
    SELECT *,
        max(load_ts) OVER (PARTITION BY business_key) AS top_load,
        row_number() OVER (
            PARTITION BY business_key
            ORDER BY load_ts DESC NULLS LAST, file_name DESC NULLS LAST,
                     cnpj_revenda ASC NULLS LAST, endcustomer_code ASC NULLS LAST,
                     sales_type ASC NULLS LAST, week ASC NULLS LAST, type ASC NULLS LAST,
                     projeto ASC NULLS LAST, nf_number ASC NULLS LAST, sku ASC NULLS LAST,
                     sales_date ASC NULLS LAST, distributor_name ASC NULLS LAST, qty ASC NULLS LAST
        ) AS rn
    FROM agg_repeated_lines
) r
WHERE load_ts = top_load
  AND file_name = (SELECT max(a.file_name) FROM agg_repeated_lines a
                   WHERE a.business_key = r.business_key AND a.load_ts = r.top_load)
GROUP BY business_key
HAVING count(*) >= 2
