-- uses: silver_financials
SELECT customer_id, snapshot_date, num_of_delayed_payment, sign(num_of_delayed_payment)::INTEGER AS delayed_payment_flag
FROM silver_financials
