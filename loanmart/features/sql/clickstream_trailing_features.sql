-- uses: applications, silver_clickstream
SELECT a.*, count(c.snapshot_date) AS click_rows, count(DISTINCT c.snapshot_date)::INTEGER AS months_seen,
    avg(COLUMNS('^fe_.*')) AS 'mean_\0'
FROM applications a
LEFT JOIN silver_clickstream c
    ON c.customer_id = a.customer_id AND c.snapshot_date BETWEEN a.snapshot_date - INTERVAL 5 MONTH AND a.snapshot_date
GROUP BY ALL
