-- uses: loan_months
SELECT own.loan_id, own.customer_id, own.snapshot_date,
    coalesce(own.dpd >= 30, false)::INTEGER AS loan_label,
    count(other.loan_id) AS other_loans,
    count(*) FILTER (other.dpd >= 30) AS other_defaults,
    (loan_label = 1 OR other_defaults > 0)::INTEGER AS borrower_label
FROM loan_months own
LEFT JOIN loan_months other
    ON other.customer_id = own.customer_id AND other.snapshot_date = own.snapshot_date AND other.loan_id <> own.loan_id
WHERE own.mob = 6
GROUP BY own.loan_id, own.customer_id, own.snapshot_date, own.dpd
