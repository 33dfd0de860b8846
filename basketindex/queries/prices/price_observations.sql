SELECT response_id, fetched_at, series_id,
    coalesce(category, 'Other') AS category,
    try_cast(year_text || '-' || period_text[2:] || '-01' AS DATE) AS obs_month,
    try_cast(value_text AS DOUBLE) AS obs_value
FROM price_entries LEFT JOIN series_buckets USING (series_id)
WHERE readable
