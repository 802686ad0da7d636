WITH versions(table_name, id, updated_at, landed_on) AS (
    SELECT 'opportunities', opportunity_id, updated_at, landed_on FROM opportunities
    UNION ALL SELECT 'contracts', contract_id, updated_at, landed_on FROM contracts
    UNION ALL SELECT 'platform_usage', workspace_id || snapshot_date, updated_at, landed_on FROM platform_usage
), marks AS (
    SELECT table_name, max(updated_at) FILTER (landed_on <= DATE '2024-11-30') AS high_water
    FROM (SELECT unnest(['opportunities', 'contracts', 'platform_usage']) AS table_name)
    LEFT JOIN versions USING (table_name)
    GROUP BY ALL
), judged AS (
    SELECT *, high_water IS NULL OR updated_at > high_water - lookback_days AS selected,
           landed_on > DATE '2024-11-30' AS changed
    FROM (SELECT *, unnest([0, 3]) AS lookback_days FROM marks)
    LEFT JOIN (FROM versions QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY updated_at DESC) = 1)
        USING (table_name)
)
SELECT table_name, lookback_days, high_water, count(id) FILTER (selected) AS selected_keys,
       count(id) FILTER (changed) AS changed_keys, count(id) FILTER (changed AND NOT selected) AS missed_keys
FROM judged
GROUP BY ALL
