-- uses: dated_records
WITH known (feed, column_name) AS (
    SELECT 'loans', column_name FROM (DESCRIBE loan_feed)
    UNION ALL SELECT 'loans', unnest(['mob', 'installments_missed', 'first_missed_date', 'dpd'])
    UNION ALL SELECT 'attributes', column_name FROM (DESCRIBE attribute_feed)
    UNION ALL SELECT 'financials', column_name FROM (DESCRIBE financial_feed)
    UNION ALL SELECT 'financials', 'credit_history_age_months'
    UNION ALL SELECT 'clickstream', column_name FROM (DESCRIBE clickstream_feed)
), extras (feed, column_name) AS (
    SELECT feed, unnest(header) FROM delivered_headers EXCEPT FROM known
), counted AS (
    SELECT feed, snapshot_date, column_name, fields[list_position(header, column_name)] AS column_value,
        count(*) AS row_count
    FROM dated_records
    JOIN extras USING (feed)
    WHERE snapshot_date IS NOT NULL AND column_name IS NOT NULL
    GROUP BY ALL
)
SELECT unnest(['bronze_' || feed, 'silver_' || feed]) AS table_name, * EXCLUDE (feed) FROM counted
