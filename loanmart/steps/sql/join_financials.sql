-- uses: applications, feature_allowlist
SELECT customer_id, snapshot_date, * EXCLUDE (customer_id, snapshot_date)
FROM applications
LEFT JOIN feature_allowlist USING (customer_id, snapshot_date)
