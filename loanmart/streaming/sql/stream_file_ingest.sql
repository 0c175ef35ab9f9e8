-- uses: dated_records
SELECT feed, snapshot_date, count(*) AS row_count, count(DISTINCT file_id) AS file_count FROM dated_records GROUP BY ALL
