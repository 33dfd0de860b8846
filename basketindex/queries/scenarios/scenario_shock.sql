SELECT i.cc_num, i.month, fine_category, personal_cpi,
    coalesce(w.weight, 0) AS weight,
    personal_cpi * (1 + coalesce(w.weight, 0) * 20 / 100) AS scenario_cpi,
    scenario_cpi - personal_cpi AS delta
FROM personal_index i
LEFT JOIN monthly_weights w
    ON w.cc_num = i.cc_num AND w.month = i.month AND category = 'Gas & Transport'
