-- uses: bronze_loans, bronze_clickstream, model_dataset
SELECT 'bronze_loans' AS table_name, snapshot_date, customer_id FROM bronze_loans
UNION ALL SELECT 'bronze_attributes', snapshot_date, customer_id FROM bronze_attributes
UNION ALL SELECT 'bronze_financials', snapshot_date, customer_id FROM bronze_financials
UNION ALL SELECT 'bronze_clickstream', snapshot_date, customer_id FROM bronze_clickstream
UNION ALL SELECT 'silver_loans', snapshot_date, customer_id FROM silver_loans
UNION ALL SELECT 'silver_attributes', snapshot_date, customer_id FROM silver_attributes
UNION ALL SELECT 'silver_financials', snapshot_date, customer_id FROM silver_financials
UNION ALL SELECT 'silver_clickstream', snapshot_date, customer_id FROM silver_clickstream
UNION ALL SELECT 'application_clickstream', snapshot_date, customer_id FROM application_clickstream
UNION ALL SELECT 'label_store', snapshot_date, customer_id FROM label_store
UNION ALL SELECT 'feature_store', feature_snapshot_date, customer_id FROM feature_store
