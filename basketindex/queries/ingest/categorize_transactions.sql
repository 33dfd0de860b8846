SELECT trans_date, cc_num, fine_category AS category, spend FROM purchase_facts
