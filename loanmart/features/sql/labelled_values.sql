-- uses: feature_values, label_store
SELECT feature, value, label FROM feature_values JOIN label_store USING (loan_id)
