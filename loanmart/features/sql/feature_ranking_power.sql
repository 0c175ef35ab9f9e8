-- uses: labelled_values, feature_names
WITH ranked AS (
    SELECT feature, label, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank,
        sum(label) OVER ascending / nullif(sum(label) OVER (PARTITION BY feature), 0)
            - sum(1 - label) OVER ascending / nullif(sum(1 - label) OVER (PARTITION BY feature), 0) AS gap
    FROM labelled_values
    WHERE value IS NOT NULL
    WINDOW ascending AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (label = 0) AS good_count, count(*) FILTER (label = 1) AS bad_count,
    (sum(midrank * label) - bad_count * (bad_count + 1) / 2) / nullif(good_count * bad_count, 0) AS auc,
    max(abs(gap)) AS ks
FROM feature_names
LEFT JOIN ranked USING (feature)
GROUP BY feature
