-- uses: silver_financials
SELECT customer_id, snapshot_date,
    annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
    delay_from_due_date, num_of_delayed_payment, num_credit_inquiries, outstanding_debt,
    credit_utilization_ratio, credit_history_age_months, total_emi_per_month, amount_invested_monthly,
    monthly_balance
FROM silver_financials
