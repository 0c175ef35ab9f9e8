-- uses: label_store
-- Two runs over parts of the months give the table of one run over all.
SELECT * FROM label_store
