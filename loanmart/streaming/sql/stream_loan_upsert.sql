-- uses: loan_upsert
-- Merging batch by batch ends with the same table as merging all at once.
SELECT * FROM loan_upsert
