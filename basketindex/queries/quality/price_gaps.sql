SELECT category, month,
    count(*) AS cards,
    avg(basket_share) AS mean_share,
    count(*) FILTER (personal_cpi IS NULL) AS cards_without_index
FROM needed_prices LEFT JOIN personal_index USING (cc_num, month)
WHERE cpi_index IS NULL
GROUP BY ALL
