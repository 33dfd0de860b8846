SELECT
    CASE grouping(month, category, fine_category)
        WHEN 0 THEN 'fine' WHEN 1 THEN 'bucket' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    month, category, fine_category,
    count(*) AS purchases,
    sum(spend) AS spend,
    count(DISTINCT cc_num) AS cards
FROM purchase_facts
GROUP BY ROLLUP (month, category, fine_category)
HAVING count(*) > 0
