WITH a AS (FROM accounts), o AS (FROM opportunities), c AS (FROM contracts), u AS (FROM platform_usage),
stored AS (
    FROM {{plans/stored_model_rows}} WHERE run_date = DATE '2024-12-31'
), expected AS (
    WITH accounts AS (FROM a WHERE landed_on <= DATE '2024-12-31'),
         opportunities AS (FROM o WHERE landed_on <= DATE '2024-12-31'),
         contracts AS (FROM c WHERE landed_on <= DATE '2024-12-31'),
         platform_usage AS (FROM u WHERE landed_on <= DATE '2024-12-31')
    FROM {{plans/keyed_model_rows}} WHERE is_row
), pairs AS (
    SELECT coalesce(s.model_name, e.model_name) AS model_name, coalesce(s.fields, e.fields) AS fields,
           s.fields AS was, e.fields AS due, s.control AS stored_value, e.control AS expected_value
    FROM stored s FULL JOIN expected e
        ON s.model_name = e.model_name AND s.id = e.id AND s.arr_month IS NOT DISTINCT FROM e.arr_month
    WHERE s.fields::VARCHAR IS DISTINCT FROM e.fields::VARCHAR
)
SELECT model_name,
       coalesce(fields ->> 'opportunity_id', fields ->> 'contract_id', fields ->> 'workspace_id') AS record_key,
       coalesce(fields ->> 'arr_month', fields ->> 'snapshot_date')::DATE AS record_date,
       CASE WHEN was IS NULL THEN 'missing' WHEN due IS NULL THEN 'surplus' ELSE 'stale' END AS finding,
       if(finding = 'stale', array_to_string(
           [name FOR name IN list_sort(json_keys(was)) IF (was ->> name) IS DISTINCT FROM (due ->> name)], ','
       ), NULL) AS changed_columns,
       stored_value, expected_value
FROM pairs
