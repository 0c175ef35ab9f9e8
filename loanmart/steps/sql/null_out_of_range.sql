-- uses: typed_attributes
SELECT customer_id, snapshot_date, 'age' AS column_name, age_number::DOUBLE AS value_before,
    CASE WHEN value_before BETWEEN 1 AND 120 THEN value_before END AS value_after
FROM typed_attributes
