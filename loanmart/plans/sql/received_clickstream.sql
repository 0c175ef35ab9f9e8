-- uses: dated_clickstream
SELECT nullif(customer_id, '') AS customer_id, day AS snapshot_date, nullif(COLUMNS('^fe_.*'), ''), late_id, received_at
FROM dated_clickstream
WHERE day(day) = 1 AND day BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
