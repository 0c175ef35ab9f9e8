-- uses: loan_months, default_chances
WITH book AS (
    SELECT bucket, unnest(range(1, 25))::INTEGER AS horizon_months, count(*) AS loan_count, sum(balance) AS balance
    FROM loan_months
    WHERE snapshot_date = DATE '2025-01-01'
    GROUP BY bucket
)
SELECT bucket, horizon_months, loan_count, coalesce(chance, 0) AS default_probability,
    default_probability * balance AS expected_default_balance
FROM book
LEFT JOIN default_chances USING (bucket, horizon_months)
