SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, ordinal)::INT AS match_rank,
       model_id, ordinal, column_name, data_type, verified_sql, score AS match_score, total_columns,
       coalesce(array_to_string(words, ' '), '') AS query_tokens
FROM (
    SELECT *, coalesce(match_score, 0) AS score
    FROM {{matching/questions}}
    JOIN {{matching/column_catalog}} USING (model_id)
    LEFT JOIN {{matching/column_relevance}} USING (query_id, ordinal)
)
QUALIFY match_rank <= 10
