-- uses: agg_repeated_lines
SELECT business_key, sales_type, sales_date, nf_number, cnpj_revenda, sku, distributor_name,
       endcustomer_code, week, type, projeto, load_ts, qty, file_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY business_key
        ORDER BY load_ts DESC NULLS LAST, file_name DESC NULLS LAST,
                 cnpj_revenda ASC NULLS LAST, endcustomer_code ASC NULLS LAST,
                 sales_type ASC NULLS LAST, week ASC NULLS LAST, type ASC NULLS LAST,
                 projeto ASC NULLS LAST, nf_number ASC NULLS LAST, sku ASC NULLS LAST,
                 sales_date ASC NULLS LAST, distributor_name ASC NULLS LAST, qty ASC NULLS LAST
    ) AS rn
    FROM agg_repeated_lines
) ranked
WHERE rn = 1
