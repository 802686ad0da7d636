SELECT date_trunc('month', created_at)::DATE AS created_month, count(*) AS ticket_count,
       count(*) FILTER (priority = 'Urgent') AS escalated_count, escalated_count / ticket_count AS escalation_rate
FROM {{sources/latest_tickets}}
GROUP BY created_month
