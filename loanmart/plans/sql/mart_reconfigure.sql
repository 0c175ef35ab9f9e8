-- uses: feature_store, silver_loans
SELECT features.*, CASE WHEN dpd >= 60 THEN 1 ELSE 0 END AS label
FROM feature_store features
JOIN silver_loans USING (loan_id)
WHERE mob = 10
