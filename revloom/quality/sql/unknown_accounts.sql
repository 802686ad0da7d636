WITH links(table_name, record_key, account_id) AS (
    SELECT 'opportunities', opportunity_id, account_id FROM opportunities
    UNION ALL SELECT 'support_tickets', ticket_id, account_id FROM support_tickets
    UNION ALL SELECT 'leads', lead_id, account_id FROM leads WHERE is_converted
)
SELECT *, count(*) AS row_count
FROM links ANTI JOIN accounts USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
