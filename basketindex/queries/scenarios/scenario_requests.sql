WITH dated AS (
    SELECT r.*, (
        SELECT max(month) FROM personal_index i
        WHERE active AND i.cc_num = r.cc_num AND month < date_trunc('month', requested_at)
    ) AS month
    FROM distinct_requests r
)
SELECT request_id,
    CASE WHEN NOT active THEN 'inactive' WHEN month IS NULL THEN 'no_index' ELSE 'ok' END AS status,
    month, personal_cpi,
    CASE WHEN month IS NOT NULL THEN coalesce(top_weight, 0) END AS weight,
    personal_cpi * (1 + weight * shock_pct / 100) AS scenario_cpi
FROM dated
LEFT JOIN personal_index USING (cc_num, month)
LEFT JOIN top_weights USING (cc_num, month, category)
