SELECT series_id, obs_month, obs_value, fetched_at, response_id
FROM price_observations
QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY obs_month DESC, fetched_at DESC, response_id DESC, obs_value DESC) = 1
