WITH lines AS (
    SELECT cc_num, last_month AS month, b.category, basket_share,
        n.cpi_index - e.cpi_index AS price_change,
        basket_share * price_change AS points
    FROM forecast_route
    JOIN basket_shares b USING (cc_num)
    JOIN cpi_norm n ON n.category = b.category AND n.month = last_month
    JOIN cpi_norm e ON e.category = b.category AND e.month = last_month - INTERVAL 12 MONTH
)
SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY round(points, 9) DESC, category) AS place
FROM lines
