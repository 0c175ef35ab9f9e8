-- uses: silver_loans
SELECT DISTINCT loan_id, customer_id, snapshot_date
FROM silver_loans
WHERE mob = 0 AND snapshot_date <= DATE '2025-01-01'
