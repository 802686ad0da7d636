SELECT row_number() OVER (ORDER BY run_count DESC, connector)::INT AS place, *
FROM (SELECT connector, count(DISTINCT run_id) AS run_count FROM run_events WHERE connector IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
