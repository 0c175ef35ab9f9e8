-- uses: loan_months
WITH observed AS (
    SELECT DISTINCT ON (loan_id) loan_id, snapshot_date AS observation_date,
        CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS point_label
    FROM loan_months WHERE mob = 6 ORDER BY snapshot_date
), worst AS (
    SELECT observed.*, max(dpd) AS max_dpd
    FROM observed JOIN loan_months USING (loan_id) WHERE snapshot_date <= observation_date GROUP BY ALL
)
SELECT *, CASE WHEN max_dpd >= 30 THEN 1 ELSE 0 END AS ever_label, ever_label = 1 AND point_label = 0 AS cured
FROM worst
