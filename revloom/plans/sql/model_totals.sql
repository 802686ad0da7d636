WITH model_rows AS (
    SELECT 'stg_accounts' AS model_name, account_id, NULL::DECIMAL(38, 6) AS control FROM {{sources/latest_accounts}}
    UNION ALL SELECT 'stg_leads', account_id, NULL FROM {{sources/latest_leads}}
    UNION ALL SELECT 'stg_opportunities', account_id, NULL FROM {{sources/latest_opportunities}}
    UNION ALL SELECT 'stg_contracts', account_id, NULL FROM {{sources/latest_contracts}}
    UNION ALL SELECT 'stg_usage', account_id, NULL FROM {{sources/latest_usage}}
    UNION ALL SELECT 'stg_tickets', account_id, NULL FROM {{sources/latest_tickets}}
    UNION ALL SELECT 'account_lead_conversion', account_id, NULL FROM {{warehouse/lead_conversion}}
    UNION ALL SELECT 'dim_accounts', account_id, NULL FROM {{warehouse/dim_accounts}}
    UNION ALL SELECT 'fact_opportunities', account_id, arr_usd FROM {{warehouse/fact_opportunities}}
    UNION ALL SELECT 'fact_arr', account_id, arr_usd FROM {{warehouse/fact_arr}}
    UNION ALL SELECT 'fact_usage', account_id, recipe_runs FROM {{warehouse/fact_usage}}
), models AS (
    SELECT unnest(['stg_accounts', 'stg_leads', 'stg_opportunities', 'stg_contracts', 'stg_usage', 'stg_tickets',
                   'account_lead_conversion', 'dim_accounts', 'fact_opportunities', 'fact_arr', 'fact_usage']) AS name
)
SELECT name AS model_name, count(model_rows.model_name) AS row_count, count(DISTINCT account_id) AS account_count,
       sum(control)::DECIMAL(38, 6) AS control_total
FROM models LEFT JOIN model_rows ON name = model_rows.model_name
GROUP BY name
