-- uses: silver_clickstream
-- All snapshots together are the whole table.
SELECT * FROM silver_clickstream
