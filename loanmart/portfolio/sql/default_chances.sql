-- uses: roll_rates
-- The chance of being 90 days past due some months after being in a bucket; absent where it is 0.
WITH RECURSIVE steps AS (
    SELECT from_bucket, to_bucket, sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY from_bucket) AS chance
    FROM roll_rates
    WHERE snapshot_date < DATE '2025-01-01' AND from_bucket <> 'dpd_90_plus'
    GROUP BY from_bucket, to_bucket
    UNION ALL
    SELECT 'dpd_90_plus', 'dpd_90_plus', 1
), chances (bucket, horizon_months, chance) AS (
    SELECT 'dpd_90_plus', 0, 1::DOUBLE
    UNION ALL
    SELECT from_bucket, horizon_months + 1, sum(steps.chance * chances.chance)
    FROM steps
    JOIN chances ON to_bucket = bucket
    WHERE horizon_months < 24
    GROUP BY ALL
)
SELECT * FROM chances
