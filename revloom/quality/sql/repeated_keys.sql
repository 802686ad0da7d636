WITH keys(table_name, record_key, row_count, distinct_rows) AS (
    SELECT 'accounts', account_id, count(*), count(DISTINCT t) FROM accounts t GROUP BY ALL
    UNION ALL SELECT 'leads', lead_id, count(*), count(DISTINCT t) FROM leads t GROUP BY ALL
    UNION ALL SELECT 'opportunities', opportunity_id, count(*), count(DISTINCT t) FROM opportunities t GROUP BY ALL
    UNION ALL SELECT 'contracts', contract_id, count(*), count(DISTINCT t) FROM contracts t GROUP BY ALL
    UNION ALL SELECT 'support_tickets', ticket_id, count(*), count(DISTINCT t) FROM support_tickets t GROUP BY ALL
    UNION ALL SELECT 'platform_usage', workspace_id || '|' || snapshot_date, count(*), count(DISTINCT t)
    FROM platform_usage t GROUP BY ALL
)
SELECT * FROM keys WHERE row_count > 1
