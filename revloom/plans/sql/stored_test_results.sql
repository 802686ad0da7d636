WITH stored AS MATERIALIZED (
    SELECT *, fields ->> 'account_id' AS account_id, count(*) OVER (PARTITION BY run_date, model_name, id, arr_month) AS copies
    FROM {{plans/stored_model_rows}}
), known AS (
    SELECT run_date, account_id, true AS is_known FROM stored WHERE model_name = 'dim_accounts'
), counted AS (
    SELECT run_date, model_name, count(is_row) AS tested_rows,
           count(is_row) - count(id) AS not_null,
           count(DISTINCT (id, arr_month)) FILTER (copies > 1) AS "unique",
           count(account_id) - count(is_known) AS relationships,
           count(*) FILTER (control < 0) AS no_negative_arr,
           count(*) FILTER ((fields ->> 'active_recipes')::INT > (fields ->> 'total_recipes')::INT) AS active_within_total
    FROM {{plans/run_models}} LEFT JOIN stored USING (run_date, model_name) LEFT JOIN known USING (run_date, account_id)
    GROUP BY ALL
)
SELECT run_date, model_name, check_name, tested_rows, failures, if(failures = 0, 'pass', 'fail') AS status
FROM counted UNPIVOT (failures FOR check_name IN (not_null, "unique", relationships, no_negative_arr, active_within_total))
WHERE CASE check_name
    WHEN 'relationships' THEN model_name <> 'dim_accounts'
    WHEN 'no_negative_arr' THEN model_name = 'fact_arr'
    WHEN 'active_within_total' THEN model_name = 'fact_usage'
    ELSE true
END
