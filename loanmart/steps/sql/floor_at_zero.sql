-- uses: typed_financials
SELECT customer_id, snapshot_date, 'delay_from_due_date' AS column_name,
    delay_from_due_date_number::DOUBLE AS value_before,
    CASE WHEN value_before < 0 THEN 0 ELSE value_before END AS value_after
FROM typed_financials
