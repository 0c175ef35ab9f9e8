-- uses: silver_loans
SELECT threshold || 'dpd_' || mob || 'mob' AS label_def, snapshot_date,
    count(*) AS label_count, count(*) FILTER (dpd >= threshold) AS default_count,
    default_count / label_count AS default_rate
FROM (SELECT *, unnest([30, 60, 90]) AS threshold FROM silver_loans WHERE mob IN (3, 6, 9, 12))
GROUP BY label_def, snapshot_date
