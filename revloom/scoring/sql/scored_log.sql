SELECT *,
       NOT regexp_matches(' ' || sql_upper || ' ', '[^\p{L}\p{N}_]CROSS JOIN[^\p{L}\p{N}_]') AS no_cross_join,
       has_filter OR len(large_tables) = 0 AS filters_on_large_tables,
       coalesce(list_min(list_transform(table_names, lambda name: len(string_split(name, '.')))) > 2, false)
           AS fully_qualified_names,
       len(keywords) > 0 AND 5 * len(matched) >= 2 * len(keywords) AS table_names_match_prompt,
       NOT regexp_matches(sql_upper, 'SELECT ([\p{L}\p{N}_]+\.)?\*') AS no_select_star,
       coalesce(upper(replace(execution_status, 'ß', 'ss')) = 'SUCCESS', false) AS execution_success,
       20 * (no_cross_join::INT + filters_on_large_tables::INT + fully_qualified_names::INT
             + table_names_match_prompt::INT) + 10 * (no_select_star::INT + execution_success::INT) AS total_score,
       total_score >= 90 AS eligible,
       CASE WHEN total_score >= 90 THEN 'eligible' WHEN total_score >= 70 THEN 'near' ELSE 'below' END AS band
FROM {{scoring/evidence}}
