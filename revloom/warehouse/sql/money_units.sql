-- Division is done on whole numbers, because DuckDB would divide decimals as doubles.
SELECT contract_id, cents::BIGINT AS value_cents, total_contract_value AS value_dollars,
       (sign(cents) * ((abs(cents) + 50) // 100))::DECIMAL(18, 0) AS whole_dollars,
       CASE WHEN months > 0 THEN sign(cents) * ((2 * abs(cents) + months) // (2 * months)) END::BIGINT AS monthly_cents
FROM (
    SELECT *, (total_contract_value::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           date_diff('month', start_date, end_date) AS months
    FROM {{sources/latest_contracts}}
)
