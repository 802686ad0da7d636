SELECT date_trunc('month', close_date)::DATE AS arr_month, sum(arr) AS total_arr
FROM (SELECT DISTINCT opportunity_id, close_date, arr FROM {{crm/wide_table}} WHERE is_won AND year(close_date) = 2024)
GROUP BY ALL
