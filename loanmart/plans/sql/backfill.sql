-- uses: monthly_rows
WITH ends (table_name, last_month) AS (
    VALUES ('bronze_loans', DATE '2025-11-01'),
        ('bronze_attributes', DATE '2025-01-01'),
        ('bronze_financials', DATE '2025-01-01'),
        ('bronze_clickstream', DATE '2024-12-01'),
        ('silver_loans', DATE '2025-11-01'),
        ('silver_attributes', DATE '2025-01-01'),
        ('silver_financials', DATE '2025-01-01'),
        ('silver_clickstream', DATE '2024-12-01'),
        ('application_clickstream', DATE '2025-01-01'),
        ('label_store', DATE '2025-11-01'),
        ('feature_store', DATE '2025-01-01')
), calendar AS (
    SELECT table_name, unnest(generate_series(DATE '2023-01-01', last_month, INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM ends
)
SELECT table_name, snapshot_date, count(stored.table_name) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM calendar
LEFT JOIN monthly_rows stored USING (table_name, snapshot_date)
GROUP BY ALL
UNION ALL
SELECT 'model_dataset', NULL, count(*), count(DISTINCT customer_id) FROM model_dataset
