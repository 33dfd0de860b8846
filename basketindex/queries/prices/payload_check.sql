SELECT response_id, verdict,
    coalesce(len(series), 0) AS series_count,
    coalesce(observations, 0) AS observations,
    coalesce(skipped, 0) AS skipped
FROM judged_responses
LEFT JOIN (
    SELECT response_id,
        count(*) FILTER (readable) AS observations,
        count(*) FILTER (NOT readable) AS skipped
    FROM price_entries
    GROUP BY response_id
) USING (response_id)
