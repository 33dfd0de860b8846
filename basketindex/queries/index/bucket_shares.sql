-- Each bucket's share of a card's month.
SELECT cc_num, month, category, sum(spend) AS spend, sum(weight) AS share
FROM monthly_weights
GROUP BY ALL
