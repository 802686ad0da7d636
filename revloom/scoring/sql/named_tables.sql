SELECT *, len(string_split(table_reference, '.')) > 2 AS fully_qualified
FROM (
    SELECT query_id, generate_subscripts(table_names, 1)::INT AS reference_no, unnest(table_names) AS table_reference
    FROM {{scoring/evidence}}
)
