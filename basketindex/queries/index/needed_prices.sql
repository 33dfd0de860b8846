-- Every basket bucket in every active month of its card, with the price if there is one.
SELECT cc_num, month, category, basket_share, cpi_index
FROM active_months JOIN basket_shares USING (cc_num) LEFT JOIN cpi_norm USING (category, month)
