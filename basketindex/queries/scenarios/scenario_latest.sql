SELECT cc_num, month, personal_cpi, weight, scenario_cpi, delta,
    printf('%.2f', personal_cpi + 1e-9) AS baseline_text,
    printf('%.2f', scenario_cpi + 1e-9) AS scenario_text,
    printf('%+.2f', delta + 1e-9) AS delta_text,
    'Gas & Transport +20%' AS shock_label
FROM scenario_shock
QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY month DESC, weight DESC) = 1
