WITH delays(table_name, days) AS (
    SELECT 'accounts', landed_on - updated_at FROM accounts
    UNION ALL SELECT 'opportunities', landed_on - updated_at FROM opportunities
    UNION ALL SELECT 'contracts', landed_on - updated_at FROM contracts
    UNION ALL SELECT 'platform_usage', landed_on - updated_at FROM platform_usage
    UNION ALL SELECT 'support_tickets', landed_on - updated_at::DATE FROM support_tickets
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (days > 3) AS late_rows,
       quantile_disc(days, 0.99)::INT AS p99_days, max(days)::INT AS max_days
FROM delays
GROUP BY ALL
