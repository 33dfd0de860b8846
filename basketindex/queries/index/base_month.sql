SELECT cc_num, min(month) AS month FROM purchase_facts GROUP BY cc_num
