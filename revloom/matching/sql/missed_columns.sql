SELECT model_id, ordinal, column_name, description, count(*) AS used_by_queries,
       count(*) FILTER (NOT is_found) AS missed_queries
FROM {{matching/column_uses}}
GROUP BY ALL
HAVING missed_queries > 0
