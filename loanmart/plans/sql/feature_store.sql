-- uses: application_clickstream, silver_attributes, silver_financials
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
FROM application_clickstream
LEFT JOIN silver_attributes USING (customer_id, snapshot_date)
LEFT JOIN silver_financials USING (customer_id, snapshot_date)
