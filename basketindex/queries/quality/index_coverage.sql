SELECT cc_num, month, personal_cpi,
    count(*) AS basket_buckets,
    count(cpi_index) AS priced_buckets,
    sum(basket_share) FILTER (cpi_index IS NOT NULL) AS coverage,
    sum(basket_share * cpi_index) / coverage AS rescaled_cpi
FROM needed_prices JOIN personal_index USING (cc_num, month)
GROUP BY cc_num, month, personal_cpi
