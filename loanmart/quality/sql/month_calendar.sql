-- uses: raw_rows
WITH months AS (
    SELECT request_id, feed, last_month,
        unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS day
    FROM backfill_requests JOIN feed_ends USING (feed)
)
SELECT request_id, feed, day AS snapshot_date, count(raw_date) AS feed_rows
FROM months
LEFT JOIN raw_rows USING (feed, day)
WHERE day <= months.last_month
GROUP BY ALL
