WITH rated AS (
    SELECT cc_num, month, yoy_pct, round(total_month + 1e-9, 2) AS spend
    FROM inflation_rates JOIN active_months USING (cc_num, month)
    WHERE yoy_pct IS NOT NULL
), placed AS (
    SELECT *,
        10 * (row_number() OVER (PARTITION BY month ORDER BY spend, cc_num) - 1)
            // count(*) OVER (PARTITION BY month) + 1 AS decile
    FROM rated
)
SELECT month, decile,
    count(*) AS cards,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    avg(yoy_pct) AS mean_yoy_pct
FROM placed
GROUP BY ALL
