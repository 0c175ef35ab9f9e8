-- uses: bronze_loans
SELECT * FROM bronze_loans WHERE snapshot_date = DATE '2024-01-01'
