-- uses: bronze_financials
SELECT customer_id, snapshot_date, column_name, value_before,
    CASE WHEN NOT regexp_full_match(value_before, '(?s) *__.*__ *') THEN replace(value_before, '_', '') END
        AS value_after
FROM bronze_financials
UNPIVOT INCLUDE NULLS (value_before FOR column_name IN (
    annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
    delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt,
    credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance
))
