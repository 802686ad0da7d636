WITH early_usage AS (FROM platform_usage WHERE landed_on <= DATE '2024-11-30'),
early_accounts AS (FROM accounts WHERE landed_on <= DATE '2024-11-30'),
first_load AS (
    WITH platform_usage AS (FROM early_usage), accounts AS (FROM early_accounts) FROM {{warehouse/fact_usage}}
), batch AS (
    FROM {{warehouse/fact_usage}} WHERE coalesce(updated_at > (SELECT max(updated_at) - 3 FROM first_load), true)
)
SELECT * FROM first_load ANTI JOIN batch USING (workspace_id, snapshot_date)
UNION ALL FROM batch
