SELECT category,
    obs_month AS month,
    min(obs_month) OVER bucket AS base_month,
    arg_min(obs_value, obs_month) OVER bucket AS base_val,
    100 * obs_value / base_val AS cpi_index
FROM cpi_series
WHERE isfinite(obs_value) AND obs_value > 0
WINDOW bucket AS (PARTITION BY category)
