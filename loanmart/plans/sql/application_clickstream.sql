-- uses: applications, silver_clickstream
WITH candidates AS (
    SELECT a.*, c.snapshot_date AS clickstream_snapshot_date, COLUMNS('^fe_.*')
    FROM applications a
    LEFT JOIN silver_clickstream c ON c.customer_id = a.customer_id AND c.snapshot_date <= a.snapshot_date
)
SELECT DISTINCT ON (loan_id, snapshot_date) *
FROM candidates
ORDER BY clickstream_snapshot_date DESC NULLS LAST, customer_id DESC NULLS LAST, COLUMNS('^fe_.*') DESC NULLS LAST
