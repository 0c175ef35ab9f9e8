-- uses: typed_financials
SELECT customer_id, snapshot_date, column_name, value_before,
    CASE WHEN value_before >= 0 THEN value_before END AS value_after
FROM (SELECT customer_id, snapshot_date, COLUMNS('(.*)_number$')::DOUBLE AS '\1' FROM typed_financials)
UNPIVOT INCLUDE NULLS (value_before FOR column_name IN (
    annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
    num_of_delayed_payment, num_credit_inquiries, outstanding_debt, credit_utilization_ratio,
    total_emi_per_month, amount_invested_monthly
))
