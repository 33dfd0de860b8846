WITH sums AS (
    SELECT cc_num, month, category, count(*) AS purchases, sum(spend) AS spend
    FROM purchase_facts
    GROUP BY ALL
)
SELECT *, spend / total_month AS weight FROM sums JOIN active_months USING (cc_num, month)
