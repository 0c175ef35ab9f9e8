-- uses: silver_attributes
WITH reports AS (
    SELECT customer_id, snapshot_date, max(lower(occupation)) AS occupation
    FROM silver_attributes
    WHERE customer_id IS NOT NULL AND occupation <> ''
    GROUP BY ALL
), changes AS (
    SELECT * FROM reports
    QUALIFY occupation IS DISTINCT FROM lag(occupation) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT customer_id, occupation, snapshot_date AS valid_from,
    (
        SELECT min(later.snapshot_date) FROM changes later
        WHERE later.customer_id = changes.customer_id AND later.snapshot_date > changes.snapshot_date
    ) AS valid_until
FROM changes
