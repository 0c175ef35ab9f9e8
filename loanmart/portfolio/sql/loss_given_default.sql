-- uses: loan_months
WITH known AS (
    SELECT *, greatest(round(balance::DOUBLE * 100), 0)::BIGINT AS owed
    FROM loan_months
    WHERE snapshot_date <= DATE '2025-01-01'
), defaulted AS (
    SELECT loan_id,
        min(snapshot_date) FILTER (bucket = 'dpd_90_plus') AS default_date,
        arg_min(owed, snapshot_date) FILTER (bucket = 'dpd_90_plus') AS exposure_cents,
        arg_max(owed, snapshot_date) AS last_balance_cents
    FROM known
    GROUP BY loan_id
    HAVING default_date IS NOT NULL
), totals AS (
    SELECT defaulted.*,
        coalesce(sum(amount_cents) FILTER (entry_type = 'recovery'), 0)::BIGINT AS recovered_cents,
        coalesce(sum(amount_cents) FILTER (entry_type = 'write_off'), 0)::BIGINT AS written_off_cents
    FROM defaulted
    LEFT JOIN (SELECT DISTINCT * FROM loan_recoveries) entries
        ON entries.loan_id = defaulted.loan_id AND entry_date BETWEEN default_date AND DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN written_off_cents > 0 THEN 'written_off' WHEN recovered_cents >= last_balance_cents THEN 'repaid'
        ELSE 'open' END AS status,
    if(status = 'open', NULL, least(greatest(last_balance_cents - recovered_cents, 0), exposure_cents)) AS loss_cents,
    loss_cents / nullif(exposure_cents, 0) AS loss_rate
FROM totals
