-- uses: typed_loans
SELECT loan_id, customer_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date,
    snapshot_date IN (SELECT snapshot_date FROM typed_loans WHERE late_id IS NOT NULL) AS rerun
FROM typed_loans
WHERE mob = 6
