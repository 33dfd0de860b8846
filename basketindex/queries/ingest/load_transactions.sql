SELECT trans_date, cc_num, category, amt FROM parsed_lines WHERE reason IS NULL
