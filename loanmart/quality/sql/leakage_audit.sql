-- uses: feature_store, label_store
WITH pairs AS (
    SELECT loan_id, feature_snapshot_date, snapshot_date AS label_date,
        date_diff('month', feature_snapshot_date, snapshot_date)::INTEGER AS months_apart
    FROM feature_store JOIN label_store USING (loan_id)
)
SELECT *,
    CASE WHEN months_apart <= 0 THEN 'label_not_after_features' WHEN months_apart < 6 THEN 'short_window'
        ELSE 'long_window' END AS finding,
    count(*) AS dataset_rows
FROM pairs
WHERE months_apart <> 6
GROUP BY ALL
