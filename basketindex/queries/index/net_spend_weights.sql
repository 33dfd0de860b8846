WITH sums AS (
    SELECT cc_num,
        date_trunc('month', trans_date)::DATE AS month,
        coalesce(bucket, 'Other') AS category,
        sum(greatest(amt, 0)) AS spend,
        sum(greatest(-amt, 0)) AS refunded
    FROM transactions_raw t LEFT JOIN code_hierarchy ON code = t.category
    WHERE isfinite(amt) AND amt <> 0
    GROUP BY 1, 2, 3
), netted AS (
    SELECT *, greatest(round(spend - refunded + 1e-9, 2), 0) AS net_spend FROM sums
)
SELECT *,
    spend / nullif(sum(spend) OVER card_month, 0) AS weight,
    net_spend / nullif(sum(net_spend) OVER card_month, 0) AS net_weight
FROM netted
WINDOW card_month AS (PARTITION BY cc_num, month)
