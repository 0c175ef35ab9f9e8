-- uses: bronze_financials
SELECT customer_id, snapshot_date, column_name, value_before,
    nullif(
        trim(value_before, ' '),
        CASE column_name WHEN 'credit_mix' THEN '_' WHEN 'payment_of_min_amount' THEN 'NM' ELSE '!@9#%8' END
    ) AS value_after
FROM bronze_financials
UNPIVOT INCLUDE NULLS (value_before FOR column_name IN (
    credit_mix, payment_of_min_amount, payment_behaviour
))
