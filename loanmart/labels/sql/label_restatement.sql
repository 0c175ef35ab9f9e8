-- uses: silver_loans, loan_upsert
WITH stated AS (
    SELECT loan_id, snapshot_date, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS old_label
    FROM silver_loans WHERE mob = 6 GROUP BY ALL
), restated AS (
    SELECT loan_id, snapshot_date, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS new_label
    FROM loan_upsert WHERE mob = 6 GROUP BY ALL
)
SELECT *,
    CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'flipped' END AS change_type
FROM stated FULL JOIN restated USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
