SELECT p.cc_num,
    row_number() OVER (ORDER BY trans_date, p.fine_category NULLS FIRST, p.spend) AS seq,
    trans_date, p.fine_category AS category, p.spend, weight, personal_cpi
FROM purchase_facts p
JOIN monthly_weights w
    ON w.cc_num = p.cc_num AND w.month = p.month
    AND w.fine_category IS NOT DISTINCT FROM p.fine_category
LEFT JOIN personal_index i ON i.cc_num = p.cc_num AND i.month = p.month
WHERE p.cc_num = (SELECT min(cc_num) FROM personal_index)
