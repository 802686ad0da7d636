SELECT model_id, ordinal::INT AS ordinal, entry.column_name, entry.description, entry.data_type, entry.verified_sql,
       total_columns
FROM (
    SELECT model_id, generate_subscripts(model_columns, 1) AS ordinal, unnest(model_columns) AS entry,
           len(model_columns)::INT AS total_columns
    FROM semantic_models
)
