WITH sums AS (
    SELECT cc_num, month, category, fine_category, sum(spend) AS spend
    FROM purchase_facts
    GROUP BY ALL
)
SELECT *,
    sum(spend) OVER (PARTITION BY cc_num, month) AS total_month,
    spend / total_month AS weight
FROM sums
