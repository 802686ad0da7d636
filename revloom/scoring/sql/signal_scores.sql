SELECT query_id, signal_no, signal_name, passed, weight, if(passed, weight, 0) AS score, total_score
FROM (
    SELECT query_id, total_score, unnest([1, 2, 3, 4, 5, 6]) AS signal_no, unnest([20, 20, 20, 20, 10, 10]) AS weight,
           unnest(['no_cross_join', 'filters_on_large_tables', 'fully_qualified_names', 'table_names_match_prompt',
                   'no_select_star', 'execution_success']) AS signal_name,
           unnest([no_cross_join, filters_on_large_tables, fully_qualified_names, table_names_match_prompt,
                   no_select_star, execution_success]) AS passed
    FROM {{scoring/scored_log}}
)
