SELECT cc_num, (last_month + to_months(horizon::INTEGER))::DATE AS month, horizon,
    last_cpi AS forecast, last_cpi AS lower, last_cpi AS upper
FROM (SELECT *, unnest(range(1, 13)) AS horizon FROM forecast_route)
