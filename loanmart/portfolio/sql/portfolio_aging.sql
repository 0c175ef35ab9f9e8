-- uses: loan_months
SELECT snapshot_date, bucket, count(*) AS loan_count,
    sum(balance) AS balance_total, sum(overdue_amt) AS overdue_total, sum(due_amt) AS due_total,
    sum(paid_amt) AS paid_total,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS loan_share,
    CASE WHEN due_total > 0 THEN paid_total / due_total END AS collection_rate
FROM loan_months
GROUP BY snapshot_date, bucket
