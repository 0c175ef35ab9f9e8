-- uses: delivered_records
WITH named AS (
    SELECT DISTINCT file_id, feed, unnest(header) AS column_name FROM delivered_headers
), cells AS (
    SELECT file_id, column_name, fields[list_position(header, column_name)] AS value
    FROM named JOIN delivered_records USING (file_id)
), judged AS (
    SELECT file_id, column_name, CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')) THEN 'double'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')
            AND coalesce(year(try_cast(value AS DATE)) > 0, false))
            THEN 'date'
    END AS narrowest
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT feed, column_name, coalesce(narrowest, 'string') AS inferred_type,
    count(*) AS file_count, min(file_id) AS first_file_id
FROM named
LEFT JOIN judged USING (file_id, column_name)
WHERE column_name IS NOT NULL
GROUP BY ALL
