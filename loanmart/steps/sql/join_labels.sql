-- uses: applications, label_store
SELECT a.*, label, l.snapshot_date AS label_date FROM applications a JOIN label_store l USING (loan_id)
