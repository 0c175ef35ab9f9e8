-- uses: label_store
-- However the rows arrive, the stream ends with the batch table.
SELECT * FROM label_store
