-- uses: silver_clickstream
SELECT DISTINCT ON (customer_id) *
FROM silver_clickstream
WHERE customer_id IS NOT NULL
ORDER BY snapshot_date DESC, COLUMNS('^fe_.*') DESC NULLS LAST
