-- uses: loan_months
WITH checks AS (
    SELECT now.loan_id, now.snapshot_date, unnest(['balance', 'overdue_amt', 'mob']) AS check_name,
        unnest([
            earlier.balance::DOUBLE - now.paid_amt,
            earlier.overdue_amt::DOUBLE + now.due_amt - now.paid_amt,
            earlier.mob::DOUBLE + 1
        ]) AS expected_value,
        unnest([now.balance::DOUBLE, now.overdue_amt::DOUBLE, now.mob::DOUBLE]) AS actual_value
    FROM loan_months now
    JOIN loan_months earlier
        ON earlier.loan_id = now.loan_id AND earlier.snapshot_date = now.snapshot_date - INTERVAL 1 MONTH
)
SELECT * FROM checks WHERE abs(actual_value - expected_value) > 0.05
