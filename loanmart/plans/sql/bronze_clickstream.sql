-- uses: received_clickstream
SELECT * EXCLUDE (late_id, received_at) FROM received_clickstream WHERE late_id IS NULL
