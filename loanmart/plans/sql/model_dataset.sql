-- uses: feature_store, label_store
SELECT features.*, labels.label
FROM feature_store features
JOIN label_store labels USING (loan_id)
