-- uses: raw_rows
SELECT feed, loan_id, customer_id, raw_date, CASE
    WHEN raw_date IS NULL OR raw_date = '' THEN 'missing_date'
    WHEN day IS NULL THEN 'unreadable_date'
    WHEN day(day) <> 1 THEN 'not_month_start'
    WHEN day < DATE '2023-01-01' THEN 'before_window'
    ELSE 'after_window'
END AS reason
FROM raw_rows
WHERE NOT taken
