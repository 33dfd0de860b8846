WITH months AS (
    SELECT cc_num, month, min(month) OVER (PARTITION BY cc_num) AS base_month FROM active_months
), relatives AS (
    SELECT category, n.month, b.month AS base_month, n.cpi_index / b.cpi_index AS ratio
    FROM cpi_norm n JOIN cpi_norm b USING (category)
), fixed AS (
    SELECT cc_num, month, base_month,
        CASE WHEN count(ratio) = count(*) THEN 100 * sum(basket_share * ratio) END AS laspeyres
    FROM months
    JOIN basket_shares USING (cc_num, base_month)
    LEFT JOIN relatives USING (category, month, base_month)
    GROUP BY ALL
), moving AS (
    SELECT cc_num, month,
        CASE WHEN count(ratio) = count(*) THEN 100 / sum(share / ratio) END AS paasche
    FROM months
    JOIN bucket_shares USING (cc_num, month)
    LEFT JOIN relatives USING (category, month, base_month)
    GROUP BY ALL
)
SELECT cc_num, month, base_month, laspeyres, paasche, sqrt(laspeyres * paasche) AS fisher
FROM fixed JOIN moving USING (cc_num, month)
