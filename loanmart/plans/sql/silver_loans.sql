-- uses: typed_loans
SELECT * EXCLUDE (late_id, received_at) FROM typed_loans WHERE late_id IS NULL
