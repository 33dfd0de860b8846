SELECT line_id, trans_num, trans_date, cc_num, category, amt,
    if(trans_num IS NULL, 1, count(*) OVER (PARTITION BY trans_num)) AS versions
FROM parsed_lines
WHERE reason IS NULL
QUALIFY trans_num IS NULL
    OR row_number() OVER (PARTITION BY trans_num ORDER BY received_at DESC, line_id DESC) = 1
