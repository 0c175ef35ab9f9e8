-- uses: label_store
SELECT *, count(*) OVER () AS total_rows
FROM label_store
ORDER BY ALL NULLS LAST
LIMIT 20
