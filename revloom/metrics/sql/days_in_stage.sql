WITH stays AS (
    SELECT *, lead(entered_at, 1, DATE '2024-12-31')
                  OVER (PARTITION BY opportunity_id ORDER BY entered_at, history_id) AS left_at
    FROM (SELECT DISTINCT * FROM stage_history WHERE entered_at <= DATE '2024-12-31')
)
SELECT stage_name, count(*) AS stay_count, avg(left_at - entered_at) AS mean_days
FROM stays
WHERE stage_name NOT IN ('Closed Won', 'Closed Lost')
GROUP BY ALL
