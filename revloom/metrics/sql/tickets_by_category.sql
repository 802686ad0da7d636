SELECT category, count(*) AS ticket_count FROM {{sources/latest_tickets}} GROUP BY ALL
