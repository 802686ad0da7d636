SELECT workspace_id, account_id, snapshot_date, active_connections, total_connections
FROM {{sources/latest_usage}}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY workspace_id)
