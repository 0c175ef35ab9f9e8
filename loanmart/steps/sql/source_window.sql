-- uses: raw_rows
SELECT feed, min(day) AS first_month, max(day) AS last_month, count(*) AS row_count
FROM raw_rows
WHERE taken
GROUP BY ALL
