-- Every data entry of the usable responses, and whether it is a monthly observation.
WITH listed AS (
    SELECT response_id, fetched_at, unnest(series) AS one FROM judged_responses
), entries AS (
    SELECT response_id, fetched_at,
        json_extract_string(one, '$.seriesID') AS series_id,
        unnest(json_extract(one, '$.data[*]')) AS entry
    FROM listed
)
SELECT response_id, fetched_at, series_id,
    json_extract_string(entry, '$.year') AS year_text,
    json_extract_string(entry, '$.period') AS period_text,
    json_extract_string(entry, '$.value') AS value_text,
    coalesce(
        series_id IS NOT NULL
        AND regexp_full_match(year_text, '\d{4}')
        AND regexp_full_match(period_text, 'M(0[1-9]|1[012])')
        AND regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(value_text AS DOUBLE)),
        false) AS readable
FROM entries
