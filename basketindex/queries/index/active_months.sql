-- The months in which each card bought something, with its spend.
SELECT cc_num, month, max(total_month) AS total_month FROM monthly_weights GROUP BY ALL
