WITH periods AS (
    SELECT grain, date_trunc(grain, snapshot_date)::DATE AS period_start,
           coalesce(sum(recipe_runs), 0)::BIGINT AS total_runs
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{sources/latest_usage}})
    GROUP BY ALL
)
SELECT *, total_runs - lag(total_runs) OVER (PARTITION BY grain ORDER BY period_start) AS run_change FROM periods
