-- uses: latest_per_key
SELECT *
FROM latest_per_key
JOIN (SELECT customer_id, count(*) AS rows_seen FROM silver_clickstream GROUP BY ALL) USING (customer_id)
