-- uses: loan_months
WITH exits AS (
    SELECT coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS mob, coalesce(bool_or(dpd >= 30), false) AS defaulted
    FROM loan_months WHERE mob >= 1 GROUP BY loan_id
), steps AS (
    SELECT mob, sum(count(*)) OVER (ORDER BY mob DESC)::BIGINT AS at_risk,
        count(*) FILTER (defaulted) AS default_count, count(*) FILTER (NOT defaulted) AS censored_count
    FROM exits GROUP BY mob
)
SELECT *, default_count / at_risk AS hazard, product(1 - default_count / at_risk) OVER (ORDER BY mob) AS survival
FROM steps
