-- The value in force for each series and month of the loaded years.
SELECT obs_month, series_id, category, obs_value
FROM price_observations
WHERE year(obs_month) BETWEEN 2018 AND 2030
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_month
    ORDER BY fetched_at DESC, response_id DESC, obs_value DESC) = 1
