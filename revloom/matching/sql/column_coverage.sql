SELECT model_id, count(DISTINCT query_id) AS query_count, count(*) AS used_columns,
       count(*) FILTER (is_found) AS found_columns, found_columns / used_columns AS coverage
FROM {{matching/column_uses}}
GROUP BY model_id
