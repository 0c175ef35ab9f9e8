-- uses: delivered_records
WITH expectations (feed, expected) AS (
    SELECT 'loans', list(column_name) FROM (DESCRIBE loan_feed)
    UNION ALL SELECT 'attributes', list(column_name) FROM (DESCRIBE attribute_feed)
    UNION ALL SELECT 'financials', list(column_name) FROM (DESCRIBE financial_feed)
    UNION ALL SELECT 'clickstream', list(column_name) FROM (DESCRIBE clickstream_feed)
), counts AS (
    SELECT file_id, count(malformed) AS record_count, count(*) FILTER (malformed) AS malformed_count
    FROM feed_files LEFT JOIN delivered_records USING (file_id)
    GROUP BY ALL
)
SELECT file_id, feed, record_count, malformed_count,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(expected) AS name EXCEPT SELECT unnest(header))) AS missing_columns,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(header) AS name EXCEPT SELECT unnest(expected))) AS extra_columns,
    nullif(min(file_id) OVER (PARTITION BY feed, content), file_id) AS duplicate_of,
    list_has_all(coalesce(header, []), coalesce(expected, [])) AND malformed_count = 0 AS is_valid
FROM feed_files
JOIN counts USING (file_id)
LEFT JOIN delivered_headers USING (file_id, feed)
LEFT JOIN expectations USING (feed)
