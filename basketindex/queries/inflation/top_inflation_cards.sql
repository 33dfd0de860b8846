WITH complete AS (
    SELECT cc_num, month FROM index_coverage WHERE priced_buckets = basket_buckets
)
SELECT r.month,
    row_number() OVER (PARTITION BY r.month ORDER BY round(yoy_pct, 9) DESC, r.cc_num) AS place,
    r.cc_num, personal_cpi, yoy_pct
FROM inflation_rates r
JOIN complete n ON n.cc_num = r.cc_num AND n.month = r.month
JOIN complete e ON e.cc_num = r.cc_num AND e.month = r.month - INTERVAL 12 MONTH
WHERE yoy_pct IS NOT NULL
QUALIFY place <= 20
