-- uses: silver_loans, loan_months, loss_given_default
-- The chain is followed for 2,000 months, by when its chances no longer change.
WITH RECURSIVE months AS (
    FROM loan_months
    JOIN (SELECT loan_id, snapshot_date, max(tenure) AS tenure FROM silver_loans GROUP BY ALL)
        USING (loan_id, snapshot_date)
), steps AS (
    SELECT now.bucket AS from_bucket, later.bucket AS to_bucket,
        count(*) / sum(count(*)) OVER (PARTITION BY now.bucket) AS chance
    FROM months now
    LEFT JOIN months later ON later.loan_id = now.loan_id AND later.snapshot_date = now.snapshot_date + INTERVAL 1 MONTH
    WHERE now.snapshot_date < DATE '2025-01-01' AND now.bucket <> 'dpd_90_plus'
        AND (later.bucket IS NOT NULL OR now.mob < now.tenure)
    GROUP BY now.bucket, later.bucket
    UNION ALL
    SELECT 'dpd_90_plus', 'dpd_90_plus', 1
), staged AS (
    SELECT loan_id, customer_id, bucket,
        CASE WHEN dpd >= 90 THEN 3 WHEN dpd < 30 THEN 1 ELSE 2 END AS stage,
        least(greatest(tenure::BIGINT - mob, 1), if(stage = 1, 12, 2147483647))::INTEGER AS horizon_months,
        balance
    FROM months
    WHERE snapshot_date = DATE '2025-01-01' AND balance > 0
), chances (state, ahead, chance) AS (
    SELECT 'dpd_90_plus', 0, 1::DOUBLE
    UNION ALL
    SELECT from_bucket, ahead + 1, sum(steps.chance * chances.chance)
    FROM steps
    JOIN chances ON to_bucket = state
    WHERE ahead < (SELECT least(max(horizon_months), 2000) FROM staged)
    GROUP BY ALL
), observed AS (
    SELECT coalesce(sum(loss_cents) / sum(exposure_cents), 0.45) AS rate
    FROM loss_given_default
    WHERE loss_rate IS NOT NULL
)
SELECT staged.*, coalesce(chance, 0) AS default_probability,
    coalesce(chance, 0) * (SELECT rate FROM observed) * balance AS expected_loss
FROM staged
LEFT JOIN chances ON state = bucket AND ahead = least(horizon_months, 2000)
