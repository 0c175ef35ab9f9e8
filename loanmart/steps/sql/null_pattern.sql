-- uses: bronze_attributes
SELECT customer_id, snapshot_date, 'occupation' AS column_name, occupation AS value_before,
    CASE WHEN NOT regexp_full_match(occupation, ' *_+ *') THEN trim(occupation, ' ') END AS value_after
FROM bronze_attributes
