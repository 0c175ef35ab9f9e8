-- uses: silver_loans
SELECT loan_id, snapshot_date, mob, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label FROM silver_loans
