-- uses: feed_ends, dated_loans, dated_attributes, dated_financials, dated_clickstream
SELECT *, coalesce(day(day) = 1 AND day BETWEEN DATE '2023-01-01' AND last_month, false) AS taken
FROM (
    SELECT 'loans' AS feed, loan_id, customer_id, snapshot_date AS raw_date, day FROM dated_loans WHERE late_id IS NULL
    UNION ALL SELECT 'attributes', NULL, customer_id, snapshot_date, day FROM dated_attributes
    UNION ALL SELECT 'financials', NULL, customer_id, snapshot_date, day FROM dated_financials
    UNION ALL SELECT 'clickstream', NULL, customer_id, snapshot_date, day FROM dated_clickstream WHERE late_id IS NULL
)
JOIN feed_ends USING (feed)
