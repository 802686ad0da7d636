SELECT model_id, ordinal, term, term_count, description_count,
       term_count * (ln((total_columns + 2) / (description_count + 1)) + 1) AS weight,
       weight / sqrt(sum(weight * weight) OVER (PARTITION BY model_id, ordinal)) AS unit_weight
FROM {{matching/description_terms}}
