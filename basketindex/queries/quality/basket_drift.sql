WITH years AS (
    SELECT a.cc_num, a.month, count(*) AS active_months, sum(b.total_month) AS trailing_spend
    FROM active_months a
    JOIN active_months b
        ON a.cc_num = b.cc_num AND date_diff('month', b.month, a.month) BETWEEN 0 AND 11
    GROUP BY ALL
), recent AS (
    SELECT y.*, category, sum(spend / trailing_spend) AS recent_share
    FROM years y
    JOIN bucket_shares s
        ON y.cc_num = s.cc_num AND date_diff('month', s.month, y.month) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT cc_num, month, active_months, trailing_spend,
    sum(least(recent_share, coalesce(basket_share, 0))) AS overlap,
    coalesce(sum(recent_share) FILTER (basket_share IS NULL), 0) AS outside_share
FROM recent LEFT JOIN basket_shares USING (cc_num, category)
GROUP BY ALL
