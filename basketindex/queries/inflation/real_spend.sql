SELECT cc_num,
    year(month)::INTEGER AS spend_year,
    count(*) AS usable_months,
    sum(total_month) AS nominal_spend,
    sum(total_month * 100 / personal_cpi) AS real_spend,
    sum(total_month * 100 / cpi_index) AS headline_real_spend
FROM personal_index JOIN active_months USING (cc_num, month) JOIN headline_index USING (month)
WHERE personal_cpi > 0
GROUP BY ALL
