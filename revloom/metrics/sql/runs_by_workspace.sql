SELECT workspace_id, sum(recipe_runs)::BIGINT AS total_runs
FROM {{sources/latest_usage}}
WHERE snapshot_date >= DATE '2024-10-01'
GROUP BY ALL
