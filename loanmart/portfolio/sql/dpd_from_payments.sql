-- uses: loan_months
WITH running AS (
    SELECT loan_id, snapshot_date, dpd,
        sum(floor(greatest(due_amt::DOUBLE, 0) * 100 + 0.5)) OVER so_far AS due,
        sum(floor(greatest(paid_amt::DOUBLE, 0) * 100 + 0.5)) OVER so_far AS paid
    FROM loan_months
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY snapshot_date)
), aged AS (
    SELECT now.loan_id, now.snapshot_date, now.dpd, min(owed.snapshot_date) AS oldest_unpaid_date
    FROM running now
    LEFT JOIN running owed
        ON owed.loan_id = now.loan_id AND owed.snapshot_date <= now.snapshot_date AND owed.due > now.paid
    GROUP BY ALL
)
SELECT *, coalesce(snapshot_date - (oldest_unpaid_date - INTERVAL 1 MONTH)::DATE, 0)::INTEGER AS payment_dpd,
    dpd IS NOT DISTINCT FROM payment_dpd AS agrees
FROM aged
