SELECT * EXCLUDE (landed_on),
       date_diff('minute', date_trunc('minute', created_at), date_trunc('minute', first_response_at))
           AS first_response_minutes,
       date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS resolution_hours,
       coalesce(status = 'Resolved', false) AS is_resolved
FROM {{sources/latest_tickets}}
