-- Weighs every description afresh for every question, straight from the definition.
WITH described AS {{matching/description_terms}},
asked AS (
    SELECT query_id, model_id, model_size, term, count(*) AS asked_count
    FROM (
        SELECT *,
               unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
        FROM {{matching/questions}}
    )
    GROUP BY ALL
), question_lengths AS (
    SELECT query_id, model_id,
           sqrt(sum((asked_count * (ln((model_size + 2) / (coalesce(description_count, 0) + 2)) + 1)) ** 2)) AS length
    FROM asked LEFT JOIN (SELECT DISTINCT model_id, term, description_count FROM described) USING (model_id, term)
    GROUP BY ALL
), weighed AS (
    SELECT query_id, ordinal, length, term_count, asked_count,
           ln((total_columns + 2) / (description_count + (asked_count IS NOT NULL)::INT + 1)) + 1 AS idf
    FROM question_lengths JOIN described USING (model_id) LEFT JOIN asked USING (query_id, term)
)
SELECT query_id, ordinal, count(asked_count)::INT AS shared_terms,
       round(sum(term_count * asked_count * idf * idf) / length / sqrt(sum((term_count * idf) ** 2)), 4) AS match_score
FROM weighed
GROUP BY query_id, ordinal, length
HAVING shared_terms > 0
