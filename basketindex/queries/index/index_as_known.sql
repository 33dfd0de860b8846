WITH known AS (
    SELECT category, obs_month, obs_value
    FROM price_observations JOIN series_buckets USING (series_id, category)
    WHERE fetched_at < TIMESTAMP '2025-03-01' AND year(obs_month) BETWEEN 2018 AND 2030
    QUALIFY row_number() OVER (
        PARTITION BY category, obs_month
        ORDER BY fetched_at DESC, response_id DESC, obs_value DESC) = 1
), rebased AS (
    SELECT category, obs_month AS month,
        100 * obs_value / arg_min(obs_value, obs_month) OVER (PARTITION BY category) AS cpi_index
    FROM known
    WHERE isfinite(obs_value) AND obs_value > 0
), loaded AS (
    SELECT *, min(month) OVER (PARTITION BY cc_num) AS first_month
    FROM purchase_facts
    WHERE loaded_at < TIMESTAMP '2025-03-01'
), shares AS (
    SELECT cc_num, category, sum(spend) / sum(sum(spend)) OVER (PARTITION BY cc_num) AS part
    FROM loaded
    WHERE month = first_month
    GROUP BY cc_num, category
)
SELECT cc_num, month, round(sum(part * cpi_index) + 1e-9, 2) AS personal_cpi
FROM (SELECT DISTINCT cc_num, month FROM loaded)
JOIN shares USING (cc_num) JOIN rebased USING (category, month)
GROUP BY ALL
