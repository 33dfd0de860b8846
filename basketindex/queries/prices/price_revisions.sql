WITH fetches AS (
    SELECT * FROM price_observations
    QUALIFY row_number() OVER (
        PARTITION BY series_id, obs_month, fetched_at ORDER BY response_id DESC, obs_value DESC) = 1
), starts AS (
    SELECT * FROM fetches
    QUALIFY obs_value IS DISTINCT FROM
        lag(obs_value) OVER (PARTITION BY series_id, obs_month ORDER BY fetched_at)
)
SELECT series_id, obs_month,
    row_number() OVER history AS revision,
    obs_value,
    fetched_at AS valid_from,
    lead(fetched_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY series_id, obs_month ORDER BY fetched_at)
