SELECT workspace_id, snapshot_date, active_recipes, total_recipes
FROM {{sources/latest_usage}}
WHERE active_recipes > total_recipes
