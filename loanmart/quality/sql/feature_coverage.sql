-- uses: feature_store, label_store
WITH flagged AS (
    SELECT *,
        EXISTS (FROM silver_attributes s WHERE s.customer_id = a.customer_id AND s.snapshot_date = a.snapshot_date)
            AS has_attributes,
        EXISTS (FROM silver_financials s WHERE s.customer_id = a.customer_id AND s.snapshot_date = a.snapshot_date)
            AS has_financials,
        EXISTS (FROM label_store l WHERE l.loan_id = a.loan_id) AS has_label
    FROM application_clickstream a
)
SELECT snapshot_date, count(*) AS applications,
    count(*) FILTER (has_attributes) AS with_attributes,
    count(*) FILTER (has_financials) AS with_financials,
    count(*) FILTER (clickstream_snapshot_date = snapshot_date) AS clickstream_same_month,
    count(*) FILTER (clickstream_snapshot_date < snapshot_date) AS clickstream_older,
    count(*) FILTER (clickstream_snapshot_date IS NULL) AS clickstream_none,
    count(*) FILTER (has_label) AS with_label,
    (SELECT count(*) FROM feature_store WHERE feature_snapshot_date = snapshot_date) AS feature_rows
FROM flagged
GROUP BY snapshot_date
