SELECT cc_num, month AS base_month, category, fine_category, weight AS w0
FROM monthly_weights
QUALIFY month = min(month) OVER (PARTITION BY cc_num)
