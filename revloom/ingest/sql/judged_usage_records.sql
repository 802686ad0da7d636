WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM usage_feed
), fields AS (
    SELECT *,
        CASE WHEN json_type(body, '$.workspace_id') = 'VARCHAR' THEN body ->> '$.workspace_id' END AS workspace_id,
        CASE WHEN json_type(body, '$.asset_id') = 'VARCHAR' THEN body ->> '$.asset_id' END AS asset_id,
        body ->> '$.kind' AS kind,
        try_strptime(body ->> '$.date', '%Y-%m-%d')::DATE AS usage_date,
        CASE WHEN json_type(body, '$.is_active') = 'BOOLEAN' THEN (body ->> '$.is_active') = 'true' END AS is_active,
        try_strptime(body ->> '$.updated_at', '%Y-%m-%dT%H:%M:%S') AS updated_at
    FROM parsed
)
SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN coalesce(workspace_id, '') = '' THEN 'bad_workspace_id'
         WHEN coalesce(asset_id, '') = '' THEN 'bad_asset_id'
         WHEN coalesce(kind, '') NOT IN ('recipe', 'connection') THEN 'bad_kind'
         WHEN (strftime(usage_date, '%Y-%m-%d') = (body ->> '$.date')) IS NOT TRUE THEN 'bad_date'
         WHEN is_active IS NULL THEN 'bad_is_active'
         WHEN (strftime(updated_at, '%Y-%m-%dT%H:%M:%S') = (body ->> '$.updated_at')) IS NOT TRUE THEN 'bad_updated_at'
    END AS reason
FROM fields
