WITH missing(table_name, column_name, record_key) AS (
    SELECT 'accounts', 'account_name', account_id FROM accounts WHERE account_name IS NULL
    UNION ALL SELECT 'leads', 'is_converted', lead_id FROM leads WHERE is_converted IS NULL
    UNION ALL SELECT 'opportunities', 'account_id', opportunity_id FROM opportunities WHERE account_id IS NULL
    UNION ALL SELECT 'opportunities', 'stage_name', opportunity_id FROM opportunities WHERE stage_name IS NULL
    UNION ALL SELECT 'opportunities', 'amount', opportunity_id FROM opportunities WHERE amount IS NULL
    UNION ALL SELECT 'platform_usage', 'active_recipes', workspace_id FROM platform_usage WHERE active_recipes IS NULL
    UNION ALL SELECT 'support_tickets', 'account_id', ticket_id FROM support_tickets WHERE account_id IS NULL
)
SELECT *, count(*) AS null_rows FROM missing GROUP BY ALL
