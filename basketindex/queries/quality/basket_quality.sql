WITH marked AS (
    SELECT *,
        month = min(month) OVER (PARTITION BY cc_num) AS opening,
        min(month) OVER (PARTITION BY cc_num, category)
            > min(month) OVER (PARTITION BY cc_num) AS missed
    FROM purchase_facts
)
SELECT cc_num,
    min(month) AS base_month,
    count(*) FILTER (opening) AS base_purchases,
    count(DISTINCT trans_date::DATE) FILTER (opening) AS base_days,
    count(DISTINCT category) FILTER (opening) AS base_buckets,
    sum(spend) FILTER (opening) AS base_spend,
    coalesce(sum(spend) FILTER (NOT opening), 0) AS later_spend,
    coalesce(sum(spend) FILTER (missed), 0) / sum(spend) FILTER (NOT opening) AS missed_share
FROM marked
GROUP BY cc_num
