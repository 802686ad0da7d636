WITH unlisted(table_name, column_name, bad_value) AS (
    SELECT 'accounts', 'account_type', account_type FROM accounts
    WHERE account_type NOT IN ('Customer', 'Prospect', 'Partner', 'Reseller')
    UNION ALL SELECT 'opportunities', 'stage_name', stage_name FROM opportunities
    WHERE stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Decision Makers',
        'Perception Analysis', 'Proposal/Price Quote', 'Negotiation/Review', 'Closed Won', 'Closed Lost')
    UNION ALL SELECT 'contracts', 'contract_status', contract_status FROM contracts
    WHERE contract_status NOT IN ('Activated', 'Signed', 'Draft', 'Expired', 'Terminated')
    UNION ALL SELECT 'support_tickets', 'priority', priority FROM support_tickets
    WHERE priority NOT IN ('Low', 'Medium', 'High', 'Urgent')
    UNION ALL SELECT 'support_tickets', 'status', status FROM support_tickets
    WHERE status NOT IN ('Open', 'In Progress', 'Resolved', 'Closed')
)
SELECT *, count(*) AS row_count FROM unlisted GROUP BY ALL
