WITH tokens AS (
    -- No word holds a space, so one can stand for the end of a text.
    SELECT doc_id, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM {{llm/lowered_documents}}
), marked AS (
    SELECT doc_id, token, checksum % 7 = 2 AS held_out FROM tokens JOIN {{llm/id_checksums}} USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM marked WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses) + count(*) + 1 FROM counts))) AS base_score
FROM marked LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
