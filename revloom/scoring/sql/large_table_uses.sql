SELECT query_id, unnest(large_tables) AS large_table, has_filter FROM {{scoring/evidence}}
