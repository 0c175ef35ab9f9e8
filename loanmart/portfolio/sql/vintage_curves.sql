-- uses: loan_months
WITH loans AS (
    SELECT loan_id, date_trunc('month', min(loan_start_date))::DATE AS vintage
    FROM silver_loans WHERE loan_id IS NOT NULL AND loan_start_date IS NOT NULL GROUP BY ALL
), aged AS (
    SELECT * FROM loan_months JOIN loans USING (loan_id) WHERE mob >= 1
), curve AS (
    SELECT vintage, mob, (SELECT count(*) FROM loans WHERE loans.vintage = aged.vintage) AS vintage_loans,
        count(DISTINCT loan_id) AS loans_reported, count(DISTINCT loan_id) FILTER (dpd >= 30) AS loans_in_default,
        (SELECT count(DISTINCT loan_id) FROM aged bad
            WHERE bad.vintage = aged.vintage AND bad.mob <= aged.mob AND bad.dpd >= 30)
            AS ever_defaulted
    FROM aged
    GROUP BY vintage, mob
)
SELECT *, ever_defaulted / vintage_loans AS cumulative_default_rate FROM curve
