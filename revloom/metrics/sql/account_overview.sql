WITH revenue AS (
    SELECT account_id, sum(arr_usd) AS earned
    FROM {{warehouse/contract_months}} WHERE arr_month = DATE '2024-12-01' GROUP BY ALL
), deals AS (
    SELECT account_id, sum(amount) AS offered
    FROM {{sources/latest_opportunities}} WHERE NOT is_won AND NOT is_closed GROUP BY ALL
), platform AS (
    SELECT account_id, count(DISTINCT workspace_id) AS workspaces, sum(recipe_runs)::BIGINT AS runs
    FROM {{sources/latest_usage}} WHERE date_trunc('month', snapshot_date) = DATE '2024-12-01' GROUP BY ALL
), help_desk AS (
    SELECT account_id, count(*) FILTER (status IN ('Open', 'In Progress')) AS waiting, avg(csat_score) AS mean_csat
    FROM {{sources/latest_tickets}} GROUP BY ALL
)
SELECT account_id, account_name, coalesce(earned, 0) AS monthly_revenue, coalesce(offered, 0) AS open_amount,
       coalesce(workspaces, 0) AS workspace_count, coalesce(runs, 0) AS recipe_runs,
       coalesce(waiting, 0) AS open_tickets, mean_csat
FROM {{sources/latest_accounts}}
LEFT JOIN revenue USING (account_id)
LEFT JOIN deals USING (account_id)
LEFT JOIN platform USING (account_id)
LEFT JOIN help_desk USING (account_id)
