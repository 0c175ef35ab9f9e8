SELECT *
FROM (
    VALUES ('loans', DATE '2025-11-01'), ('attributes', DATE '2025-01-01'),
        ('financials', DATE '2025-01-01'), ('clickstream', DATE '2024-12-01')
) ends (feed, last_month)
