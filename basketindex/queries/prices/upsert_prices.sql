SELECT obs_month,
    coalesce(i.series_id, s.series_id) AS series_id,
    category,
    coalesce(i.obs_value, s.obs_value) AS obs_value,
    s.obs_value AS old_value,
    CASE WHEN s.obs_value IS NULL THEN 'inserted'
        WHEN i.obs_value <> s.obs_value THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM cpi_series s FULL JOIN load_price_series i USING (category, obs_month)
