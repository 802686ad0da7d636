-- The rows that a full build would give, as (model, merge key, month, updated_at, control value, all fields).
-- Contracts are listed without a month as well, since one can be rebuilt into no rows.
SELECT 'dim_accounts' AS model_name, account_id AS id, NULL::DATE AS arr_month, updated_at,
       NULL::DECIMAL(38, 6) AS control, true AS is_row, to_json(model) AS fields
FROM {{warehouse/dim_accounts}} model
UNION ALL SELECT 'fact_opportunities', opportunity_id, NULL, updated_at, arr_usd, true, to_json(model)
FROM {{warehouse/fact_opportunities}} model
UNION ALL SELECT 'fact_usage', workspace_id || snapshot_date, NULL, updated_at, recipe_runs, true, to_json(model)
FROM {{warehouse/fact_usage}} model
UNION ALL SELECT 'fact_arr', contract_id, arr_month, updated_at, arr_usd, true, to_json(model)
FROM {{warehouse/fact_arr}} model
UNION ALL SELECT 'fact_arr', contract_id, NULL, updated_at, NULL, false, NULL FROM {{sources/latest_contracts}}
