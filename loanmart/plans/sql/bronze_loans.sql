-- uses: received_loans
SELECT * EXCLUDE (late_id, received_at) FROM received_loans WHERE late_id IS NULL
