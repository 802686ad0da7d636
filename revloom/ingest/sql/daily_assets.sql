WITH winners AS (
    FROM {{ingest/judged_usage_records}}
    WHERE reason IS NULL
    QUALIFY row_number()
        OVER (PARTITION BY workspace_id, kind, asset_id, usage_date ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT workspace_id, kind, usage_date, count(*) FILTER (is_active) AS active_assets, count(*) AS total_assets
FROM winners
GROUP BY ALL
