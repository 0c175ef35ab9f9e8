-- uses: typed_attributes, typed_financials
WITH cells (snapshot_date, column_name, text, number) AS (
    SELECT snapshot_date, 'age', age, age_number::DOUBLE FROM typed_attributes
    UNION ALL SELECT snapshot_date, 'occupation', occupation, 0 FROM typed_attributes
    UNION ALL SELECT snapshot_date, 'credit_mix', credit_mix, 0 FROM typed_financials
    UNION ALL SELECT snapshot_date, 'payment_of_min_amount', payment_of_min_amount, 0 FROM typed_financials
    UNION ALL SELECT snapshot_date, 'payment_behaviour', payment_behaviour, 0 FROM typed_financials
    UNION ALL SELECT snapshot_date, column_name, text, number
    FROM typed_financials UNPIVOT INCLUDE NULLS ((text, number) FOR column_name IN (
        (annual_income, annual_income_number) AS 'annual_income',
        (monthly_inhand_salary, monthly_inhand_salary_number) AS 'monthly_inhand_salary',
        (num_bank_accounts, num_bank_accounts_number) AS 'num_bank_accounts',
        (num_credit_card, num_credit_card_number) AS 'num_credit_card',
        (interest_rate, interest_rate_number) AS 'interest_rate',
        (num_of_loan, num_of_loan_number) AS 'num_of_loan',
        (delay_from_due_date, delay_from_due_date_number) AS 'delay_from_due_date',
        (num_of_delayed_payment, num_of_delayed_payment_number) AS 'num_of_delayed_payment',
        (changed_credit_limit, changed_credit_limit_number) AS 'changed_credit_limit',
        (num_credit_inquiries, num_credit_inquiries_number) AS 'num_credit_inquiries',
        (outstanding_debt, outstanding_debt_number) AS 'outstanding_debt',
        (credit_utilization_ratio, credit_utilization_ratio_number) AS 'credit_utilization_ratio',
        (total_emi_per_month, total_emi_per_month_number) AS 'total_emi_per_month',
        (amount_invested_monthly, amount_invested_monthly_number) AS 'amount_invested_monthly',
        (monthly_balance, monthly_balance_number) AS 'monthly_balance'
    ))
)
SELECT snapshot_date, column_name, CASE
    WHEN text IS NULL THEN 'missing'
    WHEN CASE column_name
        WHEN 'age' THEN false
        WHEN 'occupation' THEN regexp_full_match(trim(text, ' '), '_+')
        WHEN 'credit_mix' THEN trim(text, ' ') = '_'
        WHEN 'payment_of_min_amount' THEN trim(text, ' ') = 'NM'
        WHEN 'payment_behaviour' THEN trim(text, ' ') = '!@9#%8'
        ELSE regexp_full_match(trim(text, ' '), '(?s)__.*__')
    END THEN 'placeholder'
    WHEN number IS NULL THEN 'unreadable'
    WHEN column_name = 'age' AND number NOT BETWEEN 1 AND 120 THEN 'out_of_range'
    WHEN number >= 0 OR column_name IN ('changed_credit_limit', 'monthly_balance') THEN 'kept'
    WHEN column_name = 'delay_from_due_date' THEN 'floored'
    ELSE 'out_of_range'
END AS outcome, count(*) AS value_count
FROM cells
GROUP BY ALL
