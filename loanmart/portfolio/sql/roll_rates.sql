-- uses: loan_months
WITH moves AS (
    SELECT now.snapshot_date, now.bucket AS from_bucket, coalesce(later.bucket, 'not_reported') AS to_bucket,
        count(*) AS loan_count, sum(now.balance) AS balance_total
    FROM loan_months now
    LEFT JOIN loan_months later
        ON later.loan_id = now.loan_id AND later.snapshot_date = now.snapshot_date + INTERVAL 1 MONTH
    WHERE now.snapshot_date <= DATE '2025-10-01'
    GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate FROM moves
