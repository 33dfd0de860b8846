SELECT cc_num,
    min(month) AS first_month,
    max(month) AS last_month,
    arg_max(personal_cpi, month) AS last_cpi,
    count(*) AS observed_months,
    date_diff('month', first_month, last_month) + 1 AS n_months,
    CASE WHEN n_months < 6 THEN 'naive' ELSE 'sarima' END AS route
FROM personal_index
GROUP BY cc_num
