WITH texts AS (
    SELECT *, regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}') AS words FROM {{matching/column_catalog}}
), terms AS (
    SELECT model_id, ordinal, total_columns,
           unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
    FROM texts
)
SELECT *, (count(*) OVER (PARTITION BY model_id, term))::INT AS description_count
FROM (SELECT *, count(*)::INT AS term_count FROM terms GROUP BY ALL)
