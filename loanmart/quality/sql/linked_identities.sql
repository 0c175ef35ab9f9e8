-- uses: silver_attributes
WITH RECURSIVE shown AS (
    SELECT DISTINCT customer_id, ssn FROM silver_attributes
    WHERE customer_id IS NOT NULL AND regexp_full_match(ssn, '\d{3}-\d\d-\d{4}') AND ssn <> '000-00-0000'
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM silver_attributes WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached JOIN shown here ON here.customer_id = reached.other JOIN shown there USING (ssn)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
