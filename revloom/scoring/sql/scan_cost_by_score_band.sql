SELECT warehouse_name, date_trunc('month', start_time)::DATE AS start_month, band, count(*) AS query_count,
       avg(total_score) AS mean_score, coalesce(sum(bytes_scanned), 0)::DECIMAL(38, 0) AS bytes_scanned,
       coalesce(sum(rows_produced), 0)::DECIMAL(38, 0) AS rows_produced
FROM {{scoring/scored_log}}
GROUP BY ALL
