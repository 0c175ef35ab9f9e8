-- uses: model_dataset
WITH cases AS (
    SELECT DISTINCT loan_id, customer_id, feature_snapshot_date AS snapshot_date, label FROM model_dataset
), pieces AS (
    SELECT customer_id, snapshot_date,
        translate(unnest(string_split(type_of_loan, ',')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS piece
    FROM silver_financials
), types AS (
    SELECT DISTINCT customer_id, snapshot_date, trim(regexp_replace(trim(piece, ' '), '^and ', ''), ' ') AS loan_type
    FROM pieces WHERE loan_type <> ''
)
SELECT loan_type, count(*) AS case_count, count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate
FROM cases LEFT JOIN types USING (customer_id, snapshot_date)
GROUP BY ALL
