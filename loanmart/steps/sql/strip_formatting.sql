-- uses: bronze_attributes
SELECT customer_id, snapshot_date, 'age' AS column_name, age AS value_before,
    replace(age, '_', '') AS value_after
FROM bronze_attributes
