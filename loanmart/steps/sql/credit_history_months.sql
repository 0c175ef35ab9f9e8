-- uses: silver_financials
SELECT customer_id, snapshot_date, credit_history_age, credit_history_age_months FROM silver_financials
