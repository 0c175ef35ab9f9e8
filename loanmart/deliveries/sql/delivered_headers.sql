-- uses: delivered_lines
SELECT file_id, feed, list_transform(fields, lambda name: lower(name)) AS header FROM delivered_lines
WHERE line_number = 1
