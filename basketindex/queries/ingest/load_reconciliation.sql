SELECT file_name,
    count(*) AS line_count,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND amt < 0) AS refunds,
    count(*) FILTER (reason IS NULL AND amt = 0) AS zeros,
    count(*) FILTER (reason IS NULL AND amt > 0) AS purchases,
    count(*) FILTER (reason IS NULL AND amt > 0 AND cc_num = 'nan') AS no_card,
    count(*) FILTER (reason IS NULL AND amt > 0 AND code IS NULL) AS unmapped,
    coalesce(sum(amt) FILTER (reason IS NULL AND amt > 0), 0) AS spend,
    coalesce(sum(-amt) FILTER (reason IS NULL AND amt < 0), 0) AS refunded
FROM parsed_lines LEFT JOIN code_hierarchy ON code = category
GROUP BY file_name
