-- uses: silver_financials
SELECT customer_id, snapshot_date, monthly_balance, monthly_inhand_salary,
    CASE WHEN monthly_inhand_salary > 0 THEN monthly_balance::DOUBLE / monthly_inhand_salary END::FLOAT
        AS monthly_balance_ratio
FROM silver_financials
