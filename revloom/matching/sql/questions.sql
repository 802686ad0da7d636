SELECT DISTINCT query_id, model_id, len(model_columns) AS model_size,
       regexp_extract_all(lower(coalesce(prompt, '')), '[\p{L}\p{N}_]{2,}') AS words
FROM query_log JOIN semantic_models USING (model_id)
