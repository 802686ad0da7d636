SELECT arr_month, industry, count(*) AS contract_count, coalesce(sum(arr_usd), 0) AS revenue,
       coalesce(sum(arr_usd) FILTER (is_new_arr), 0) AS new_revenue,
       coalesce(sum(arr_usd) FILTER (is_churning_arr), 0) AS churning_revenue
FROM {{warehouse/fact_arr}}
GROUP BY ALL
