SELECT cc_num, base_month, base_spend, last_month AS month, last_cpi AS personal_cpi
FROM basket_quality LEFT JOIN forecast_route USING (cc_num)
