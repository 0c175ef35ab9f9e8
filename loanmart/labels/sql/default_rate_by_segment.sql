-- uses: model_dataset
WITH segments AS (
    SELECT year(feature_snapshot_date)::VARCHAR AS applied, coalesce((age - age % 10)::VARCHAR, 'unknown') AS aged,
        coalesce(delayed_payment_flag::VARCHAR, 'unknown') AS delayed, label
    FROM model_dataset
)
SELECT coalesce(applied, 'all') AS application_year, coalesce(aged, 'all') AS age_band,
    coalesce(delayed, 'all') AS delayed_payments,
    count(*) AS row_count, count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate
FROM segments
GROUP BY CUBE (applied, aged, delayed)
HAVING row_count > 0
