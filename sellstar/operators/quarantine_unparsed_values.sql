-- uses: silver_typed
SELECT file_name, load_ts, nf_number, src_salesdate AS salesdate, src_qty AS qty_text,
       CASE WHEN sales_date IS NULL AND qty IS NULL THEN 'both' WHEN sales_date IS NULL THEN 'date' ELSE 'qty' END AS problem
FROM silver_typed
WHERE distributor_name IS NOT NULL
  AND lower(strip_accents(rtrim(distributor_name))) <> lower(strip_accents(rtrim('OWN_BRANDSHOP')))
  AND lower(strip_accents(rtrim(type))) IN ('lfd', 'mon', 'mobile', 'note pc', 'tablet', 'ctv')
  AND (sales_date IS NULL OR qty IS NULL)
