-- Every response with its verdict and, if usable, its series.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body
    FROM price_responses
), judged AS (
    SELECT *,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body, '$.Results.series') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            ELSE 'ok' END AS verdict
    FROM bodies
)
SELECT response_id, fetched_at, verdict,
    CASE WHEN verdict = 'ok' THEN json_extract(body, '$.Results.series[*]') END AS series
FROM judged
