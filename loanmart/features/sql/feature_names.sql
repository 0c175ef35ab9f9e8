-- uses: feature_store
SELECT feature
FROM (
    SELECT count(COLUMNS(* EXCLUDE (loan_id, customer_id, feature_snapshot_date, clickstream_snapshot_date)))
    FROM feature_store
) UNPIVOT (value_count FOR feature IN (COLUMNS(*)))
