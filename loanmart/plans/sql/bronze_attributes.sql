-- uses: dated_attributes
SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date, day)), ''), day AS snapshot_date
FROM dated_attributes
WHERE day(day) = 1 AND day BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
