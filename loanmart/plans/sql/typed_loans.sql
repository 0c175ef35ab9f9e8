-- uses: parsed_loans
WITH filled AS (
    SELECT loan_id, customer_id, loan_start_date, coalesce(COLUMNS('tenure|installment_num|.*_amt|balance'), 0),
        snapshot_date, late_id, received_at
    FROM parsed_loans
), quotients AS (
    SELECT *, coalesce(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)), 0) AS quotient FROM filled
)
SELECT * EXCLUDE (quotient, late_id, received_at),
    installment_num AS mob,
    greatest(least(quotient, 2147483647), -2147483647)::INTEGER AS installments_missed,
    CASE WHEN quotient > 0 THEN (snapshot_date - to_months(least(installments_missed, 5000)))::DATE END
        AS first_missed_date,
    CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd,
    late_id, received_at
FROM quotients
