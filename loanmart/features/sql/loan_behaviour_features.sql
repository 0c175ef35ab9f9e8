-- uses: loan_months
WITH pairs AS (
    SELECT now.loan_id, now.snapshot_date, date_diff('month', past.snapshot_date, now.snapshot_date) AS age,
        past.dpd, past.paid_amt, past.due_amt, past.overdue_amt
    FROM loan_months now JOIN loan_months past ON past.loan_id = now.loan_id AND past.snapshot_date <= now.snapshot_date
)
SELECT loan_id, snapshot_date, (count(*) FILTER (age <= 2))::INTEGER AS months_seen_3m,
    max(dpd) FILTER (age <= 2) AS max_dpd_3m,
    CASE WHEN sum(due_amt) FILTER (age <= 2) > 0
        THEN sum(paid_amt) FILTER (age <= 2) / sum(due_amt) FILTER (age <= 2) END
        AS paid_ratio_3m,
    (min(age) FILTER (overdue_amt > 0))::INTEGER AS months_since_overdue
FROM pairs
GROUP BY ALL
