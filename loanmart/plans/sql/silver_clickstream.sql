-- uses: typed_clickstream
SELECT * EXCLUDE (late_id, received_at) FROM typed_clickstream WHERE late_id IS NULL
