-- The largest weight in each bucket of a card's month.
SELECT cc_num, month, category, max(weight) AS top_weight FROM monthly_weights GROUP BY ALL
