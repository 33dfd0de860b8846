-- Each bucket's share of a card's fixed basket.
SELECT cc_num, base_month, category, sum(w0) AS basket_share FROM base_weights GROUP BY ALL
