SELECT workspace_id, usage_date, active_assets AS active_recipes, total_assets AS total_recipes
FROM {{ingest/daily_assets}}
WHERE kind = 'recipe'
