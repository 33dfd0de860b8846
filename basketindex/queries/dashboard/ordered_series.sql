SELECT row_number() OVER (ORDER BY cc_num, month) AS seq,
    cc_num, month,
    row_number() OVER (PARTITION BY cc_num ORDER BY month) AS card_seq,
    personal_cpi
FROM personal_index
