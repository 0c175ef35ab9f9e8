-- uses: received_loans
SELECT loan_id, customer_id,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d\d-\d\d') AND loan_start_date NOT LIKE '0000%'
        THEN try_cast(loan_start_date AS DATE) END AS loan_start_date,
    try_cast(regexp_extract(
        COLUMNS('tenure|installment_num'), '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1
    ) AS INTEGER),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('.*_amt|balance'), '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS FLOAT), 'inf'), '-inf'),
    snapshot_date, late_id, received_at
FROM received_loans
