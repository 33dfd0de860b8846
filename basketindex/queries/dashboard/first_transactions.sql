SELECT cc_num,
    row_number() OVER (PARTITION BY cc_num ORDER BY trans_date, category NULLS FIRST, spend) AS seq,
    trans_date, category, spend
FROM categorize_transactions
QUALIFY seq <= 50
