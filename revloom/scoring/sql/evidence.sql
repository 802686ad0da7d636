-- DuckDB upper-cases one character at a time, so the sharp s is spelled out first.
SELECT *,
       list_filter(regexp_extract_all(sql_upper, '(?:FROM|JOIN) ([A-Z0-9_$."]+)', 1),
           lambda name: name NOT IN ('WHERE', 'ON', 'SET', 'SELECT', 'WITH', 'LATERAL', 'UNNEST')) AS table_names,
       list_filter(['OBT_SALESFORCE', 'AGGREGATED_RECIPES_OVER_TIME_COMB', 'AGGREGATED_CONNECTIONS_OVER_TIME_COMB',
           'QUERY_HISTORY', 'ACCESS_HISTORY'], lambda name: contains(sql_upper, name)) AS large_tables,
       list_has_any(regexp_extract_all(sql_upper, '[\p{L}\p{N}_]+'), ['WHERE', 'ON']) AS has_filter,
       regexp_extract_all(upper(replace(coalesce(prompt, ''), 'ß', 'ss')), '[A-Z]{4,}') AS keywords,
       ' ' || regexp_replace(sql_upper, '[^A-Z]+', ' ', 'g') AS spaced_words,
       list_filter(keywords, lambda word: contains(spaced_words, ' ' || word[:4])) AS matched
FROM (
    SELECT DISTINCT *,
           regexp_replace(upper(replace(coalesce(query_text, ''), 'ß', 'ss')), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')
               AS sql_upper
    FROM query_log
)
