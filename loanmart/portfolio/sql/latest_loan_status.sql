-- uses: loan_months
SELECT loan_id, snapshot_date, customer_id, mob, balance, overdue_amt, dpd, bucket,
    count(*) OVER (PARTITION BY loan_id)::INTEGER AS months_reported
FROM loan_months
WHERE snapshot_date <= DATE '2025-01-01'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY loan_id)
