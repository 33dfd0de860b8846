SELECT cc_num FROM personal_index GROUP BY cc_num
