SELECT cc_num, month, personal_cpi,
    sum(weight) AS weight,
    personal_cpi + sum(delta) AS scenario_cpi,
    sum(delta) AS delta
FROM scenario_shock
GROUP BY cc_num, month, personal_cpi
