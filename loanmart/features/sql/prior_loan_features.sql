-- uses: applications, loan_months
WITH known AS (
    SELECT a.*, count(DISTINCT m.loan_id) AS prior_loans,
        count(DISTINCT m.loan_id) FILTER (dpd >= 30) AS prior_defaulted_loans,
        max(dpd) AS worst_prior_dpd,
        coalesce(sum(balance) FILTER (m.snapshot_date = a.snapshot_date - INTERVAL 1 MONTH), 0) AS last_month_balance,
        coalesce(sum(overdue_amt) FILTER (m.snapshot_date = a.snapshot_date - INTERVAL 1 MONTH), 0)
            AS last_month_overdue
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM applications) a
    LEFT JOIN loan_months m ON m.customer_id = a.customer_id AND m.snapshot_date < a.snapshot_date
    GROUP BY ALL
)
SELECT a.loan_id, known.*
FROM applications a
JOIN known ON known.customer_id IS NOT DISTINCT FROM a.customer_id AND known.snapshot_date = a.snapshot_date
