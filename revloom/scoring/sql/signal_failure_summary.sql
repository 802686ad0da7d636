SELECT signal_name, count(*) FILTER (NOT passed) AS failed_queries,
       count(*) FILTER (NOT passed AND total_score < 90 AND total_score + weight >= 90) AS one_fix_away
FROM (
    SELECT unnest(['no_cross_join', 'filters_on_large_tables', 'fully_qualified_names', 'table_names_match_prompt',
                   'no_select_star', 'execution_success']) AS signal_name
)
LEFT JOIN {{scoring/signal_scores}} USING (signal_name)
GROUP BY signal_name
