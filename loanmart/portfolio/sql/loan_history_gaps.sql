-- uses: loan_months
SELECT a.loan_id, (a.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (min(b.snapshot_date) - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', a.snapshot_date, min(b.snapshot_date)) - 1)::INTEGER AS missing_months
FROM loan_months a
JOIN loan_months b ON b.loan_id = a.loan_id AND b.snapshot_date > a.snapshot_date
GROUP BY a.loan_id, a.snapshot_date
HAVING missing_months > 0
