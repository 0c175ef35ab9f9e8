-- uses: silver_loans
SELECT loan_id, snapshot_date, installments_missed, first_missed_date FROM silver_loans
