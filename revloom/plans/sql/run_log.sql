SELECT run_date, model_name, count(id) AS row_count, max(updated_at) AS high_water,
       sum(control)::DECIMAL(38, 6) AS control_total
FROM {{plans/run_models}} LEFT JOIN {{plans/stored_model_rows}} USING (run_date, model_name)
GROUP BY ALL
