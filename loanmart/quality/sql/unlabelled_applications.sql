-- uses: applications, label_store
WITH lasts
    AS (SELECT loan_id, max(mob) AS last_mob, max(snapshot_date) AS last_snapshot_date FROM silver_loans GROUP BY ALL)
SELECT DISTINCT loan_id, snapshot_date, last_mob, last_snapshot_date,
    CASE WHEN loan_id IS NULL THEN 'no_loan_id' WHEN last_mob < 6 THEN 'not_reached' ELSE 'month_missing' END AS reason
FROM applications
ANTI JOIN label_store USING (loan_id)
LEFT JOIN lasts USING (loan_id)
