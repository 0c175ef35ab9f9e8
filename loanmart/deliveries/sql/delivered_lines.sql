-- Every non-blank line of every file, numbered from 1 and split into its values.
WITH files AS (
    SELECT file_id, feed, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\n|\r'),
        lambda line: trim(line, ' ') <> ''
    ) AS lines
    FROM feed_files
)
SELECT file_id, feed, generate_subscripts(lines, 1) AS line_number,
    list_transform(
        regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
FROM files
