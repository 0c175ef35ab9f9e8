-- The outer joins give an empty feed one row of nulls, so that every column still appears.
WITH cells (feed, target_type, column_name, text, is_row) AS (
    SELECT 'loans', 'INT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM loan_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        tenure, installment_num
    ))
    UNION ALL
    SELECT 'loans', 'FLOAT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM loan_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        loan_amt, due_amt, paid_amt, overdue_amt, balance
    ))
    UNION ALL
    SELECT 'attributes', 'INT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM attribute_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        age
    ))
    UNION ALL
    SELECT 'financials', 'INT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM financial_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        num_bank_accounts, num_credit_card, interest_rate, num_of_loan, delay_from_due_date,
        num_of_delayed_payment, num_credit_inquiries
    ))
    UNION ALL
    SELECT 'financials', 'FLOAT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM financial_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        annual_income, monthly_inhand_salary, changed_credit_limit, outstanding_debt,
        credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance
    ))
    UNION ALL
    SELECT 'clickstream', 'FLOAT', column_name, text, is_row
    FROM (FROM (VALUES (0)) LEFT JOIN (SELECT *, true AS is_row FROM clickstream_feed) ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16,
        fe_17, fe_18, fe_19, fe_20
    ))
), converted AS (
    SELECT *, CASE
        WHEN target_type = 'INT'
            THEN try_cast(regexp_extract(text, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INTEGER)::DOUBLE
        ELSE nullif(nullif(try_cast(regexp_extract(
            text, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS FLOAT), 'inf'), '-inf')::DOUBLE
    END AS value
    FROM cells
)
SELECT feed, column_name, target_type,
    count(is_row) FILTER (text IS NULL OR text = '') AS missing_count,
    count(*) FILTER (text <> '' AND value IS NULL) AS failed_count,
    count(value) AS converted_count, min(value) AS min_value, max(value) AS max_value
FROM converted
GROUP BY ALL
