-- uses: delivered_financials
WITH stripped AS (
    SELECT *,
        regexp_replace(COLUMNS('num_.*|interest_rate|delay_from_due_date'), '(?s)^ *__.*__ *$|_', '', 'g') AS 'int_\0',
        regexp_replace(
            COLUMNS('annual_income|monthly_.*|changed_credit_limit|outstanding_debt|.*_ratio|total_emi.*|amount_.*'),
            '(?s)^ *__.*__ *$|_', '', 'g'
        ) AS 'float_\0'
    FROM delivered_financials
)
SELECT *,
    try_cast(regexp_extract(COLUMNS('^int_(.*)'), '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INTEGER)
        AS '\1_number',
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^float_(.*)'), '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS FLOAT), 'inf'), '-inf') AS '\1_number'
FROM stripped
