-- uses: bronze_attributes
SELECT *, try_cast(regexp_extract(replace(age, '_', ''), '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INTEGER)
    AS age_number
FROM bronze_attributes
