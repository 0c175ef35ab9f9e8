-- uses: parsed_loans
SELECT loan_id, snapshot_date, coalesce(COLUMNS('tenure|installment_num|.*_amt|balance'), 0),
    concat_ws(',',
        CASE WHEN parsed_loans.tenure IS NULL THEN 'tenure' END,
        CASE WHEN parsed_loans.installment_num IS NULL THEN 'installment_num' END,
        CASE WHEN parsed_loans.loan_amt IS NULL THEN 'loan_amt' END,
        CASE WHEN parsed_loans.due_amt IS NULL THEN 'due_amt' END,
        CASE WHEN parsed_loans.paid_amt IS NULL THEN 'paid_amt' END,
        CASE WHEN parsed_loans.overdue_amt IS NULL THEN 'overdue_amt' END,
        CASE WHEN parsed_loans.balance IS NULL THEN 'balance' END
    ) AS filled_columns
FROM parsed_loans
WHERE late_id IS NULL
