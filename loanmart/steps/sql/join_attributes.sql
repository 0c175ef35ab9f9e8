-- uses: applications, silver_attributes
SELECT customer_id, snapshot_date, loan_id, age
FROM applications
LEFT JOIN silver_attributes USING (customer_id, snapshot_date)
