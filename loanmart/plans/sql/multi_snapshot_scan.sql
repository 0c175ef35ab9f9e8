-- uses: silver_loans
SELECT * FROM silver_loans WHERE snapshot_date IN (DATE '2023-03-01', DATE '2024-02-01', DATE '2025-11-01')
