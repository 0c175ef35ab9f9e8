-- Loan rows with their date read. Late rows are included and carry a late_id.
SELECT *,
    CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d') AND snapshot_date NOT LIKE '0000%'
        THEN try_cast(snapshot_date AS DATE) END AS day
FROM (FROM loan_feed UNION ALL BY NAME SELECT DISTINCT * FROM loan_late_rows)
