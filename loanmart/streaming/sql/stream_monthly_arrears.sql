-- uses: silver_loans
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (overdue_amt > 0) AS overdue_rows,
    count(*) FILTER (dpd >= 30) AS default_rows, sum(balance) AS balance_total, sum(overdue_amt) AS overdue_total
FROM silver_loans
GROUP BY ALL
