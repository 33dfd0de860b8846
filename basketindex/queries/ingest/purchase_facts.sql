-- One row per purchase, with its month and its place in the category hierarchy.
SELECT trans_date, loaded_at, cc_num,
    date_trunc('month', trans_date)::DATE AS month,
    t.category AS raw_code,
    fine_category,
    coalesce(bucket, 'Other') AS category,
    amt AS spend
FROM transactions_raw t LEFT JOIN code_hierarchy ON code = t.category
WHERE isfinite(amt) AND amt > 0
