-- uses: silver_financials
SELECT customer_id, snapshot_date, total_emi_per_month, monthly_inhand_salary,
    CASE WHEN monthly_inhand_salary > 0 THEN total_emi_per_month::DOUBLE / monthly_inhand_salary END::FLOAT
        AS emi_to_income_ratio
FROM silver_financials
