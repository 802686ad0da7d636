SELECT query_id, no_cross_join, filters_on_large_tables, fully_qualified_names, table_names_match_prompt,
       no_select_star, execution_success, total_score, eligible
FROM {{scoring/scored_log}}
