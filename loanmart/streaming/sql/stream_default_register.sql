-- uses: silver_loans
SELECT loan_id, min(snapshot_date) AS first_default_date, max(snapshot_date) AS last_default_date,
    count(DISTINCT snapshot_date)::INTEGER AS default_months, max(dpd) AS worst_dpd
FROM silver_loans
WHERE loan_id IS NOT NULL AND dpd >= 30
GROUP BY ALL
