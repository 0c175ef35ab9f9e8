-- uses: typed_attributes
SELECT customer_id, name,
    CASE WHEN age_number BETWEEN 1 AND 120 THEN age_number END AS age,
    ssn,
    CASE WHEN NOT regexp_full_match(trim(occupation, ' '), '_+') THEN trim(occupation, ' ') END AS occupation,
    snapshot_date
FROM typed_attributes
