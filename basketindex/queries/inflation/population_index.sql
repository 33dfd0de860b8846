SELECT month,
    count(*) AS cards,
    avg(personal_cpi) AS mean_cpi,
    median(personal_cpi) AS median_cpi,
    sum(personal_cpi * total_month) / sum(total_month) AS spend_weighted_cpi,
    max(cpi_index) AS headline_cpi
FROM personal_index JOIN active_months USING (cc_num, month) LEFT JOIN headline_index USING (month)
GROUP BY month
