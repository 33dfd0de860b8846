SELECT raw_code,
    count(*) AS purchases,
    count(DISTINCT cc_num) AS cards,
    sum(spend) AS spend,
    sum(spend) / (SELECT sum(spend) FROM purchase_facts) AS spend_share,
    min(trans_date) AS first_seen,
    max(trans_date) AS last_seen
FROM purchase_facts
WHERE fine_category IS NULL
GROUP BY raw_code
