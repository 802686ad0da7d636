SELECT if(grouping(priority) = 1, 'overall', 'priority') AS report_level, priority, count(*) AS answered_count,
       quantile_cont(first_response_minutes, 0.5::DOUBLE) AS p50_minutes,
       quantile_cont(first_response_minutes, 0.95::DOUBLE) AS p95_minutes
FROM {{warehouse/staged_tickets}}
WHERE first_response_at IS NOT NULL
GROUP BY ROLLUP (priority)
HAVING count(*) > 0
