-- uses: delivered_records
WITH picked AS (
    SELECT file_id,
        fields[list_position(header, 'customer_id')] AS customer_id,
        fields[list_position(header, 'annual_income')] AS annual_income,
        fields[list_position(header, 'monthly_inhand_salary')] AS monthly_inhand_salary,
        fields[list_position(header, 'num_bank_accounts')] AS num_bank_accounts,
        fields[list_position(header, 'num_credit_card')] AS num_credit_card,
        fields[list_position(header, 'interest_rate')] AS interest_rate,
        fields[list_position(header, 'num_of_loan')] AS num_of_loan,
        fields[list_position(header, 'type_of_loan')] AS type_of_loan,
        fields[list_position(header, 'delay_from_due_date')] AS delay_from_due_date,
        fields[list_position(header, 'num_of_delayed_payment')] AS num_of_delayed_payment,
        fields[list_position(header, 'changed_credit_limit')] AS changed_credit_limit,
        fields[list_position(header, 'num_credit_inquiries')] AS num_credit_inquiries,
        fields[list_position(header, 'credit_mix')] AS credit_mix,
        fields[list_position(header, 'outstanding_debt')] AS outstanding_debt,
        fields[list_position(header, 'credit_utilization_ratio')] AS credit_utilization_ratio,
        fields[list_position(header, 'credit_history_age')] AS credit_history_age,
        fields[list_position(header, 'payment_of_min_amount')] AS payment_of_min_amount,
        fields[list_position(header, 'total_emi_per_month')] AS total_emi_per_month,
        fields[list_position(header, 'amount_invested_monthly')] AS amount_invested_monthly,
        fields[list_position(header, 'payment_behaviour')] AS payment_behaviour,
        fields[list_position(header, 'monthly_balance')] AS monthly_balance,
        fields[list_position(header, 'snapshot_date')] AS date_text,
        fields[list_position(header, 'branch_code')] AS branch_code
    FROM delivered_records
    WHERE feed = 'financials'
)
SELECT * EXCLUDE (date_text), try_strptime(date_text, '%d/%m/%Y')::DATE AS snapshot_date
FROM picked
WHERE regexp_full_match(date_text, '0?1/\d\d?/\d{4}') AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
