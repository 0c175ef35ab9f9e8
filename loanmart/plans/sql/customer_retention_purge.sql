-- uses: backfill
WITH expired AS (
    SELECT customer_id FROM monthly_rows WHERE table_name LIKE 'bronze%'
    GROUP BY customer_id
    HAVING max(snapshot_date) < DATE '2024-07-01'
), remaining AS (
    FROM monthly_rows ANTI JOIN expired USING (customer_id)
    UNION ALL
    SELECT 'model_dataset', NULL, features.customer_id
    FROM (FROM feature_store ANTI JOIN expired USING (customer_id)) features
    JOIN (FROM label_store ANTI JOIN expired USING (customer_id)) USING (loan_id)
)
SELECT b.table_name, b.snapshot_date, count(r.table_name) AS row_count, count(DISTINCT customer_id) AS customer_count,
    max(b.row_count) - count(r.table_name) AS removed_count
FROM backfill b
LEFT JOIN remaining r ON r.table_name = b.table_name AND r.snapshot_date IS NOT DISTINCT FROM b.snapshot_date
GROUP BY b.table_name, b.snapshot_date
