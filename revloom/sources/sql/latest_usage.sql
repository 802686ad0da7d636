SELECT * FROM platform_usage
QUALIFY row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC) = 1
