SELECT request_id, r.cc_num, last_month AS month, last_cpi AS personal_cpi,
    coalesce(top_weight, 0) AS weight,
    last_cpi * (1 + weight * shock_pct / 100) AS scenario_cpi
FROM distinct_requests r
JOIN forecast_route USING (cc_num)
LEFT JOIN top_weights t ON t.cc_num = r.cc_num AND t.month = last_month AND t.category = r.category
WHERE active
