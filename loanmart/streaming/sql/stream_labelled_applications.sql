-- uses: applications, label_store
SELECT DISTINCT loan_id, a.snapshot_date AS application_date, l.snapshot_date AS label_date, label
FROM applications a JOIN label_store l USING (loan_id)
