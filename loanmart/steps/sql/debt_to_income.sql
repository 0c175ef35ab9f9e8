-- uses: silver_financials
SELECT customer_id, snapshot_date, outstanding_debt, annual_income,
    CASE WHEN annual_income > 0 THEN outstanding_debt::DOUBLE / annual_income END::FLOAT
        AS debt_to_income_ratio
FROM silver_financials
