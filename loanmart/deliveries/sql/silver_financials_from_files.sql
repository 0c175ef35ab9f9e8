-- uses: typed_delivered_financials
SELECT file_id,
    customer_id,
    CASE WHEN annual_income_number >= 0 THEN annual_income_number END AS annual_income,
    CASE WHEN monthly_inhand_salary_number >= 0 THEN monthly_inhand_salary_number END AS monthly_inhand_salary,
    CASE WHEN num_bank_accounts_number >= 0 THEN num_bank_accounts_number END AS num_bank_accounts,
    CASE WHEN num_credit_card_number >= 0 THEN num_credit_card_number END AS num_credit_card,
    CASE WHEN interest_rate_number >= 0 THEN interest_rate_number END AS interest_rate,
    CASE WHEN num_of_loan_number >= 0 THEN num_of_loan_number END AS num_of_loan,
    type_of_loan,
    CASE WHEN delay_from_due_date_number < 0 THEN 0 ELSE delay_from_due_date_number END AS delay_from_due_date,
    CASE WHEN num_of_delayed_payment_number >= 0 THEN num_of_delayed_payment_number END AS num_of_delayed_payment,
    changed_credit_limit_number AS changed_credit_limit,
    CASE WHEN num_credit_inquiries_number >= 0 THEN num_credit_inquiries_number END AS num_credit_inquiries,
    nullif(trim(credit_mix, ' '), '_') AS credit_mix,
    CASE WHEN outstanding_debt_number >= 0 THEN outstanding_debt_number END AS outstanding_debt,
    CASE WHEN credit_utilization_ratio_number >= 0 THEN credit_utilization_ratio_number END AS credit_utilization_ratio,
    credit_history_age,
    nullif(trim(payment_of_min_amount, ' '), 'NM') AS payment_of_min_amount,
    CASE WHEN total_emi_per_month_number >= 0 THEN total_emi_per_month_number END AS total_emi_per_month,
    CASE WHEN amount_invested_monthly_number >= 0 THEN amount_invested_monthly_number END AS amount_invested_monthly,
    nullif(trim(payment_behaviour, ' '), '!@9#%8') AS payment_behaviour,
    monthly_balance_number AS monthly_balance,
    snapshot_date,
    try_cast(
        12 * try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]+Years', 1) AS DOUBLE)
        + try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]+Months', 1) AS DOUBLE)
    AS INTEGER) AS credit_history_age_months,
    branch_code
FROM typed_delivered_financials
