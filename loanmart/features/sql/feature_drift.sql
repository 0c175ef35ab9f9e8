-- uses: feature_values
WITH baseline AS (
    SELECT feature, list(value ORDER BY value) AS sorted
    FROM feature_values WHERE year(feature_snapshot_date) = 2023 AND value IS NOT NULL GROUP BY ALL
), cut AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS points FROM baseline
), periods AS (
    SELECT feature, CASE WHEN year(feature_snapshot_date) > 2023 THEN feature_snapshot_date END AS month,
        count(*) AS row_count,
        histogram(CASE WHEN value IS NULL THEN -1 ELSE coalesce(len([p FOR p IN points IF p < value]), 0) END) AS counts
    FROM feature_values LEFT JOIN cut USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT feature, month, row_count, bin, greatest(coalesce(counts[bin], 0) / row_count, 0.0001) AS share
    FROM (SELECT *, unnest(range(-1, 10)) AS bin FROM periods)
)
SELECT m.feature, m.month AS feature_snapshot_date, m.row_count, sum((m.share - b.share) * ln(m.share / b.share)) AS psi
FROM shares m
LEFT JOIN shares b ON b.feature = m.feature AND b.bin = m.bin AND b.month IS NULL
WHERE m.month IS NOT NULL
GROUP BY ALL
