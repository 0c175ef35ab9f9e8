-- uses: loan_months
WITH overdue AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date)
        IS DISTINCT FROM snapshot_date - INTERVAL 1 MONTH AS opens
    FROM loan_months WHERE overdue_amt > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY loan_id ORDER BY snapshot_date)::INTEGER AS spell_number
    FROM overdue
), spells AS (
    SELECT loan_id, min(snapshot_date) AS spell_start, max(snapshot_date) AS spell_end, spell_number,
        count(*)::INTEGER AS spell_months, max(overdue_amt) AS peak_overdue, max(dpd) AS peak_dpd
    FROM numbered GROUP BY ALL
)
SELECT *, EXISTS (FROM loan_months m WHERE m.loan_id = spells.loan_id AND snapshot_date = spell_end + INTERVAL 1 MONTH)
    AS cured
FROM spells
