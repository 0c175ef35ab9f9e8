-- uses: raw_rows
WITH months AS (
    SELECT feed, unnest(generate_series(DATE '2023-01-01', last_month, INTERVAL 1 MONTH))::DATE AS day FROM feed_ends
), counts AS (
    SELECT feed, day AS snapshot_date, count(raw_date) AS row_count
    FROM months LEFT JOIN raw_rows USING (feed, day)
    GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY feed ORDER BY snapshot_date) AS previous_count,
    row_count / nullif(previous_count, 0) AS change_ratio
FROM counts
