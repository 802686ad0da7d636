SELECT account_type, count(DISTINCT opportunity_id) AS deal_count, sum(arr) FILTER (copy_no = 1) AS arr_once,
       sum(DISTINCT arr) AS arr_distinct_values, sum(arr) AS arr_all_rows
FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id) AS copy_no FROM {{crm/wide_table}})
GROUP BY ALL
