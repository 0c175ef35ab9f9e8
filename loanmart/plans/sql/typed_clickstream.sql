-- uses: received_clickstream
SELECT customer_id, snapshot_date,
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^fe_.*'), '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS FLOAT), 'inf'), '-inf'),
    late_id, received_at
FROM received_clickstream
