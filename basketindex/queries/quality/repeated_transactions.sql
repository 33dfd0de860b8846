SELECT trans_date, cc_num, category, amt,
    count(*) AS copies,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    CASE WHEN isfinite(amt) AND amt > 0 THEN (count(*) - 1) * amt ELSE 0 END AS excess_spend
FROM transactions_raw
GROUP BY trans_date, cc_num, category, amt
HAVING count(*) > 1
