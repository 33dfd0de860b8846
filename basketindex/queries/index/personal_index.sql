SELECT cc_num, month, round(sum(contribution) + 1e-9, 2) AS personal_cpi
FROM priced_basket
GROUP BY ALL
