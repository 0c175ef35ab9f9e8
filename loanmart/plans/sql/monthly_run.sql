-- uses: feature_store, label_store
SELECT features.*, labels.label
FROM feature_store features
LEFT JOIN label_store labels ON labels.loan_id = features.loan_id AND labels.snapshot_date <= DATE '2024-07-01'
WHERE feature_snapshot_date <= DATE '2024-07-01'
