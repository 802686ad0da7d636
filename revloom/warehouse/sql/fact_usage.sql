SELECT workspace_id, snapshot_date, account_id, account_name, account_type, industry, active_recipes, total_recipes,
       active_connections, total_connections, recipe_runs, snapshots.updated_at
FROM {{sources/latest_usage}} snapshots
LEFT JOIN {{sources/latest_accounts}} USING (account_id)
