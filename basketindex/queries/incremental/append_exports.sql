WITH everything AS (
    SELECT trans_date, cc_num, amt, false AS added FROM transactions_raw
    UNION ALL
    SELECT trans_date, cc_num, amt, true FROM load_transactions
)
SELECT date_trunc('month', trans_date)::DATE AS month,
    count(*) FILTER (NOT added) AS stored_rows,
    count(*) FILTER (added) AS added_rows,
    count(DISTINCT cc_num) AS cards,
    coalesce(sum(amt) FILTER (isfinite(amt) AND amt > 0), 0) AS spend
FROM everything
GROUP BY ALL
