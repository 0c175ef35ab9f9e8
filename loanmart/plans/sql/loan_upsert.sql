-- uses: typed_loans, silver_loans
WITH winners AS (
    SELECT DISTINCT ON (loan_id, snapshot_date) * EXCLUDE (received_at)
    FROM typed_loans
    WHERE late_id IS NOT NULL AND loan_id IS NOT NULL
    ORDER BY received_at DESC, late_id DESC
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM silver_loans ANTI JOIN winners USING (loan_id, snapshot_date)
