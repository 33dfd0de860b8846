WITH cards AS (
    SELECT month, category, personal_cpi, coalesce(share, 0) AS share
    FROM (
        SELECT *, unnest((SELECT list(category) FROM series_buckets)) AS category
        FROM personal_index
    ) LEFT JOIN bucket_shares USING (cc_num, month, category)
), shocked AS (
    SELECT *, unnest(range(-50, 51))::INTEGER AS shock_pct FROM cards
), effects AS (
    SELECT *, personal_cpi * share * shock_pct / 100 AS delta FROM shocked WHERE shock_pct <> 0
)
SELECT month, category, shock_pct,
    count(*) AS cards,
    count(*) FILTER (share > 0) AS exposed_cards,
    avg(personal_cpi) AS mean_cpi,
    avg(delta) AS mean_delta,
    arg_max(delta, abs(delta)) AS largest_delta
FROM effects
GROUP BY ALL
