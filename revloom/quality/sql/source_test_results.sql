WITH results(table_name, column_name, check_name, failures) AS (
    VALUES
    ('accounts', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM accounts)),
    ('accounts', 'account_name', 'not_null', (SELECT count(*) - count(account_name) FROM accounts)),
    ('leads', 'lead_id', 'not_null', (SELECT count(*) - count(lead_id) FROM leads)),
    ('leads', 'is_converted', 'not_null', (SELECT count(*) - count(is_converted) FROM leads)),
    ('opportunities', 'opportunity_id', 'not_null', (SELECT count(*) - count(opportunity_id) FROM opportunities)),
    ('opportunities', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM opportunities)),
    ('opportunities', 'amount', 'not_null', (SELECT count(*) - count(amount) FROM opportunities)),
    ('contracts', 'contract_id', 'not_null', (SELECT count(*) - count(contract_id) FROM contracts)),
    ('platform_usage', 'workspace_id', 'not_null', (SELECT count(*) - count(workspace_id) FROM platform_usage)),
    ('platform_usage', 'active_recipes', 'not_null', (SELECT count(*) - count(active_recipes) FROM platform_usage)),
    ('support_tickets', 'ticket_id', 'not_null', (SELECT count(*) - count(ticket_id) FROM support_tickets)),
    ('support_tickets', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM support_tickets))
    UNION ALL
    SELECT table_name, column_name, 'unique', count(record_key)
    FROM (VALUES ('accounts', 'account_id'), ('leads', 'lead_id'), ('opportunities', 'opportunity_id'),
                 ('contracts', 'contract_id'), ('support_tickets', 'ticket_id')) tests(table_name, column_name)
    LEFT JOIN {{quality/repeated_keys}} USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'account_id', 'relationships', coalesce(sum(row_count), 0)::BIGINT
    FROM (VALUES ('opportunities'), ('support_tickets')) tests(table_name)
    LEFT JOIN {{quality/unknown_accounts}} USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values', count(bad_value)
    FROM (VALUES ('accounts', 'account_type'), ('contracts', 'contract_status'), ('support_tickets', 'priority'),
                 ('support_tickets', 'status')) tests(table_name, column_name)
    LEFT JOIN {{quality/unlisted_values}} USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
