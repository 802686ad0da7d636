WITH used AS (
    SELECT query_id, model_id, ordinal, column_name, description
    FROM (SELECT *, regexp_extract_all(sql_upper, '[A-Z0-9_]+') AS names FROM {{scoring/scored_log}} WHERE eligible)
    JOIN {{matching/column_catalog}} USING (model_id)
    WHERE list_contains(names, upper(replace(column_name, 'ß', 'ss')))
)
SELECT used.*, match_rank IS NOT NULL AS is_found
FROM used LEFT JOIN {{matching/column_matches}} USING (query_id, model_id, ordinal)
