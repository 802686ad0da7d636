SELECT workspace_id, usage_date, active_assets AS active_connections, total_assets AS total_connections
FROM {{ingest/daily_assets}}
WHERE kind = 'connection'
