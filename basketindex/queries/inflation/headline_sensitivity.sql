WITH rates AS (
    SELECT cc_num, mom_pct AS y, 100 * (h.cpi_index / e.cpi_index - 1) AS x
    FROM inflation_rates r
    JOIN headline_index h ON h.month = r.month
    JOIN headline_index e ON e.month = r.month - INTERVAL 1 MONTH
    WHERE mom_pct IS NOT NULL
)
SELECT cc_num,
    count(*) AS pairs,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM rates
GROUP BY cc_num
HAVING count(*) >= 6
