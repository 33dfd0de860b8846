WITH rebased AS (
    SELECT category, obs_month AS month,
        100 * obs_value / arg_min(obs_value, obs_month) OVER (PARTITION BY category) AS cpi_index
    FROM upsert_prices
    WHERE isfinite(obs_value) AND obs_value > 0
), restated AS (
    SELECT cc_num, month, round(sum(basket_share * cpi_index) + 1e-9, 2) AS new_cpi
    FROM active_months JOIN basket_shares USING (cc_num) JOIN rebased USING (category, month)
    GROUP BY ALL
)
SELECT cc_num, month,
    CASE WHEN personal_cpi IS NULL THEN 'inserted'
        WHEN new_cpi IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    personal_cpi AS old_cpi, new_cpi
FROM personal_index FULL JOIN restated USING (cc_num, month)
WHERE personal_cpi IS DISTINCT FROM new_cpi
