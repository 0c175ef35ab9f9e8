-- Clickstream rows with their date read. Late rows are included and carry a late_id.
SELECT *,
    CASE WHEN regexp_full_match(snapshot_date, '\d\d?/\d\d?/\d{4}') AND snapshot_date NOT LIKE '%0000'
        THEN try_strptime(snapshot_date, '%d/%m/%Y')::DATE END AS day
FROM (FROM clickstream_feed UNION ALL BY NAME SELECT DISTINCT * FROM clickstream_late_rows)
