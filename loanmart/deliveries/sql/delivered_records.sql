-- uses: delivered_headers
SELECT file_id, feed, header, fields, len(fields) <> len(header) AS malformed
FROM delivered_lines
JOIN delivered_headers USING (file_id, feed)
WHERE line_number > 1
