SELECT cc_num, first_month, last_month, last_cpi,
    (SELECT cpi_index FROM headline_index WHERE month = last_month) AS headline_cpi,
    observed_months AS index_rows,
    (SELECT count(*) FROM monthly_weights w WHERE w.cc_num = r.cc_num) AS weight_rows,
    12::BIGINT AS forecast_rows,
    (SELECT count(*) FROM purchase_facts p WHERE p.cc_num = r.cc_num) AS purchase_rows,
    cc_num = min(cc_num) OVER () AS is_default
FROM forecast_route r
