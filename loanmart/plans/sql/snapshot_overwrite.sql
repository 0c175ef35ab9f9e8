-- uses: label_store
SELECT * FROM label_store WHERE month(snapshot_date) <> 7
UNION ALL
SELECT loan_id, customer_id, CASE WHEN dpd >= 60 THEN 1 ELSE 0 END, '60dpd_12mob', snapshot_date
FROM silver_loans
WHERE mob = 12 AND month(snapshot_date) = 7
