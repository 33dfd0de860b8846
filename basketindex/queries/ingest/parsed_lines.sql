-- Every export line read under its own header; reason is null if the line loads.
WITH split AS (
    SELECT *,
        regexp_extract_all(header_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_names,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields
    FROM export_lines
), unquoted AS (
    SELECT *,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw_names] AS names,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw_fields] AS fields
    FROM split
), picked AS (
    SELECT line_id, file_name, received_at, line_text,
        len(fields) > len(names)
            OR NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS malformed,
        trim(fields[list_position(names, 'trans_date_trans_time')], ' ') AS time_text,
        trim(fields[list_position(names, 'amt')], ' ') AS amount_text,
        coalesce(nullif(fields[list_position(names, 'cc_num')], ''), 'nan') AS cc_num,
        coalesce(nullif(fields[list_position(names, 'category')], ''), 'nan') AS category,
        nullif(fields[list_position(names, 'merchant')], '') AS merchant,
        nullif(fields[list_position(names, 'trans_num')], '') AS trans_num
    FROM unquoted
), typed AS (
    SELECT *,
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(time_text AS TIMESTAMP) END AS trans_date,
        CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(amount_text AS DOUBLE))
            THEN try_cast(amount_text AS DOUBLE) END AS amt
    FROM picked
)
SELECT *,
    CASE WHEN malformed THEN 'malformed'
        WHEN trans_date IS NULL THEN 'bad_date'
        WHEN amt IS NULL THEN 'bad_amount' END AS reason
FROM typed
