-- Attribute rows with their date read.
SELECT *,
    CASE WHEN regexp_full_match(snapshot_date, '\d\d?/\d\d?/\d{4}') AND snapshot_date NOT LIKE '%0000'
        THEN try_strptime(snapshot_date, '%d/%m/%Y')::DATE END AS day
FROM attribute_feed
