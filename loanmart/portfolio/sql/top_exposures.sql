-- uses: loan_months
WITH totals AS (
    SELECT snapshot_date, customer_id, count(*) AS loan_count,
        sum(round(balance::DOUBLE * 100)::BIGINT)::BIGINT AS balance_cents
    FROM loan_months GROUP BY ALL
), shares AS (
    SELECT *, sum(balance_cents) OVER (PARTITION BY snapshot_date) AS book FROM totals
)
SELECT snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY balance_cents DESC, customer_id)::INTEGER AS exposure_rank,
    customer_id, loan_count, balance_cents, CASE WHEN book > 0 THEN balance_cents / book END AS book_share
FROM shares
WHERE customer_id IS NOT NULL
QUALIFY exposure_rank <= 10
