SELECT * EXCLUDE (landed_on)
FROM support_tickets
WHERE account_id IS NOT NULL
    AND (priority IN ('Low', 'Medium', 'High', 'Urgent')) IS NOT FALSE
    AND (status IN ('Open', 'In Progress', 'Resolved', 'Closed')) IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
