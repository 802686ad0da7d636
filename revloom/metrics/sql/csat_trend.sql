SELECT date_trunc('month', created_at)::DATE AS created_month, count(*) AS ticket_count,
       count(csat_score) AS response_count, avg(csat_score) AS mean_csat
FROM {{sources/latest_tickets}}
GROUP BY ALL
