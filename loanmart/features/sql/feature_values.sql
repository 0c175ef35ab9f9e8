-- uses: feature_store
SELECT loan_id, feature_snapshot_date, feature, value
FROM (
    SELECT loan_id, feature_snapshot_date,
        COLUMNS(* EXCLUDE (loan_id, customer_id, feature_snapshot_date, clickstream_snapshot_date))::DOUBLE
    FROM feature_store
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (loan_id, feature_snapshot_date))))
