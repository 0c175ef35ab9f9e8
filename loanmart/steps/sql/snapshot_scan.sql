-- uses: silver_financials
SELECT * FROM silver_financials WHERE snapshot_date = DATE '2024-01-01'
