-- uses: raw_rows
SELECT feed, raw_date, count(*) AS row_count, day AS snapshot_date FROM raw_rows GROUP BY ALL
