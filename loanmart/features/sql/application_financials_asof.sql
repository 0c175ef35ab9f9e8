-- uses: applications, silver_financials
SELECT DISTINCT ON (a.loan_id, a.customer_id, a.snapshot_date)
    a.*, f.snapshot_date AS financials_date,
    date_diff('month', f.snapshot_date, a.snapshot_date)::INTEGER AS months_stale,
    annual_income, monthly_inhand_salary, outstanding_debt, total_emi_per_month
FROM applications a
LEFT JOIN silver_financials f ON f.customer_id = a.customer_id AND f.snapshot_date <= a.snapshot_date
ORDER BY f.snapshot_date DESC, annual_income DESC NULLS LAST, monthly_inhand_salary DESC NULLS LAST,
    outstanding_debt DESC NULLS LAST, total_emi_per_month DESC NULLS LAST
