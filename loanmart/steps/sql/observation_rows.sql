-- uses: silver_loans
SELECT * FROM silver_loans WHERE mob = 6
