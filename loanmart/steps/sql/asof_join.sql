-- uses: applications, silver_clickstream
SELECT DISTINCT ON (a.loan_id, a.customer_id, a.snapshot_date)
    a.*, c.snapshot_date AS clickstream_snapshot_date, COLUMNS('^fe_.*')
FROM applications a
LEFT JOIN silver_clickstream c ON c.customer_id = a.customer_id AND c.snapshot_date <= a.snapshot_date
ORDER BY c.snapshot_date DESC, COLUMNS('^fe_.*') DESC NULLS LAST
