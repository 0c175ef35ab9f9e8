-- uses: silver_loans
SELECT DISTINCT ON (loan_id, snapshot_date)
    loan_id, snapshot_date, customer_id, mob, due_amt, paid_amt, overdue_amt, balance, dpd,
    CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN 'dpd_1_29'
        WHEN dpd < 60 THEN 'dpd_30_59' WHEN dpd < 90 THEN 'dpd_60_89' ELSE 'dpd_90_plus' END AS bucket
FROM silver_loans
WHERE loan_id IS NOT NULL
ORDER BY overdue_amt DESC, mob DESC, due_amt DESC, paid_amt DESC, balance DESC, customer_id DESC NULLS LAST
