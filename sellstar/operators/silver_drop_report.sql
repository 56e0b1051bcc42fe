SELECT load_ts, reason, count(*) AS n_rows FROM (
    SELECT load_ts,
        CASE
            WHEN upper(substr(coalesce(tier1_partnername, distributor), 1, 255)) IS NULL THEN 'no_distributor'
            WHEN lower(strip_accents(rtrim(upper(substr(coalesce(tier1_partnername, distributor), 1, 255)))))
                 = lower(strip_accents(rtrim('OWN_BRANDSHOP'))) THEN 'excluded'
            WHEN coalesce(lower(strip_accents(rtrim(substr(type, 1, 50)))) IN ('lfd', 'mon', 'mobile', 'note pc', 'tablet', 'ctv'), false) = false
                 THEN 'out_of_scope_type'
            ELSE 'kept'
        END AS reason
    FROM sellout_raw
) r GROUP BY load_ts, reason
