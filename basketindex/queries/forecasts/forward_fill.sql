WITH calendar AS (
    SELECT cc_num, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM forecast_route
)
SELECT c.cc_num, c.month, personal_cpi, i.month <> c.month AS is_filled, i.month AS source_month
FROM calendar c ASOF JOIN personal_index i ON c.cc_num = i.cc_num AND c.month >= i.month
