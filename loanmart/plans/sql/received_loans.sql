-- uses: dated_loans
SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date, day, late_id, received_at)), ''), day AS snapshot_date, late_id,
    received_at
FROM dated_loans
WHERE day(day) = 1 AND day BETWEEN DATE '2023-01-01' AND DATE '2025-11-01'
