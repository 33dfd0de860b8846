WITH months AS (
    SELECT cc_num, month, lag(month) OVER (PARTITION BY cc_num ORDER BY month) AS previous_month
    FROM active_months
    WHERE month IN (
        SELECT month FROM cpi_norm JOIN series_buckets USING (category)
        GROUP BY month HAVING count(*) = 5)
), links AS (
    SELECT m.cc_num, m.month, previous_month, sum(share * n.cpi_index / p.cpi_index) AS link
    FROM months m
    LEFT JOIN bucket_shares s ON s.cc_num = m.cc_num AND s.month = previous_month
    LEFT JOIN cpi_norm n ON n.category = s.category AND n.month = m.month
    LEFT JOIN cpi_norm p ON p.category = s.category AND p.month = previous_month
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY cc_num ORDER BY month) AS chained_cpi
FROM links
