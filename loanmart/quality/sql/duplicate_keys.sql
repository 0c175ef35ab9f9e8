-- uses: silver_loans, silver_attributes, silver_financials, silver_clickstream
WITH keys (table_name, entity_id, snapshot_date, row_count, version_count) AS (
    SELECT 'silver_loans', loan_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_loans t GROUP BY ALL
    UNION ALL
    SELECT 'silver_attributes', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_attributes t GROUP BY ALL
    UNION ALL
    SELECT 'silver_financials', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_financials t GROUP BY ALL
    UNION ALL
    SELECT 'silver_clickstream', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_clickstream t GROUP BY ALL
)
SELECT * FROM keys WHERE entity_id IS NOT NULL AND row_count > 1
