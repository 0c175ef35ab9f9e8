-- uses: labelled_values
WITH ordered AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM labelled_values WHERE value IS NOT NULL GROUP BY ALL
), cut AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS points FROM ordered
), bins AS (
    SELECT feature,
        CASE WHEN value IS NULL THEN -1 ELSE len([p FOR p IN points IF p < value]) END::INTEGER AS bin_number,
        count(*) FILTER (label = 0) AS good_count, count(*) FILTER (label = 1) AS bad_count
    FROM labelled_values LEFT JOIN cut USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, (good_count + 0.5::DOUBLE) / nullif(sum(good_count) OVER (PARTITION BY feature), 0) AS g,
        (bad_count + 0.5::DOUBLE) / nullif(sum(bad_count) OVER (PARTITION BY feature), 0) AS b
    FROM bins
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
