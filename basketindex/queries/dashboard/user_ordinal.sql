SELECT cc_num, row_number() OVER (ORDER BY cc_num) - 1 AS user_id
FROM personal_index
GROUP BY cc_num
