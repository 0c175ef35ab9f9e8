-- uses: loan_upsert, silver_clickstream, silver_attributes, silver_financials
WITH aligned AS (
    SELECT DISTINCT ON (loan_id, snapshot_date) *
    FROM (
        SELECT a.loan_id, a.customer_id, a.snapshot_date, c.snapshot_date AS clickstream_snapshot_date,
            COLUMNS('^fe_.*')
        FROM loan_upsert a
        LEFT JOIN silver_clickstream c ON c.customer_id = a.customer_id AND c.snapshot_date <= a.snapshot_date
        WHERE mob = 0 AND a.snapshot_date <= DATE '2025-01-01'
    )
    ORDER BY clickstream_snapshot_date DESC NULLS LAST, customer_id DESC NULLS LAST, COLUMNS('^fe_.*') DESC NULLS LAST
), features AS (
    SELECT loan_id, customer_id, snapshot_date AS feature_snapshot_date, clickstream_snapshot_date, age,
        annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        delay_from_due_date, num_of_delayed_payment, num_credit_inquiries, outstanding_debt,
        credit_utilization_ratio, credit_history_age_months, total_emi_per_month, amount_invested_monthly,
        monthly_balance,
        CASE WHEN annual_income > 0 THEN outstanding_debt::DOUBLE / annual_income END::FLOAT AS debt_to_income_ratio,
        CASE WHEN monthly_inhand_salary > 0 THEN total_emi_per_month::DOUBLE / monthly_inhand_salary END::FLOAT
            AS emi_to_income_ratio,
        CASE WHEN monthly_inhand_salary > 0 THEN monthly_balance::DOUBLE / monthly_inhand_salary END::FLOAT
            AS monthly_balance_ratio,
        (num_of_delayed_payment > 0)::INTEGER AS delayed_payment_flag,
        COLUMNS('^fe_.*')
    FROM aligned
    LEFT JOIN silver_attributes USING (customer_id, snapshot_date)
    LEFT JOIN silver_financials USING (customer_id, snapshot_date)
)
SELECT features.*, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label
FROM features
JOIN loan_upsert USING (loan_id)
WHERE mob = 6
