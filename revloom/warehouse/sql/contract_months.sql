-- The monthly amount is worked out in whole millionths, because DuckDB would divide decimals as doubles.
WITH terms AS (
    SELECT *, nullif(date_diff('month', start_date, end_date), 0) AS term,
           (total_contract_value::DECIMAL(38, 2) * 1000000)::HUGEINT AS millionths,
           unnest(generate_series(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS arr_month
    FROM {{sources/latest_contracts}}
    WHERE contract_status IN ('Activated', 'Signed')
)
SELECT *, date_diff('month', start_date, arr_month) AS month_no,
       ((sign(millionths) * ((2 * abs(millionths) + term) // (2 * term)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(24, 6)
           AS arr_usd
FROM terms
WHERE month_no BETWEEN 0 AND term - 1
