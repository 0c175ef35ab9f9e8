-- uses: model_dataset
-- The outer join gives an empty table one row of nulls, so that every pair still appears.
WITH cells AS (
    SELECT * FROM (
        SELECT row_number() OVER () AS id,
            COLUMNS(d.* EXCLUDE (loan_id, customer_id, feature_snapshot_date, clickstream_snapshot_date))::DOUBLE
        FROM (VALUES (0)) LEFT JOIN model_dataset d ON true
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells a
JOIN cells b ON a.id = b.id AND a.feature < b.feature
GROUP BY ALL
