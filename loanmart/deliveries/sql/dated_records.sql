-- uses: delivered_records, feed_ends
WITH records AS (
    SELECT feed, file_id, header, fields, last_month, fields[list_position(header, 'snapshot_date')] AS text,
        CASE
            WHEN feed = 'loans' AND regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE)
            WHEN feed <> 'loans'
                AND regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')::DATE
        END AS day
    FROM delivered_records JOIN feed_ends USING (feed)
)
SELECT feed, file_id, header, fields,
    CASE WHEN day(day) = 1 AND day BETWEEN DATE '2023-01-01' AND last_month THEN day END AS snapshot_date
FROM records
