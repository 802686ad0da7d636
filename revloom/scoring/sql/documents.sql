WITH verdicts AS (
    SELECT query_id, string_agg(signal_name || if(passed, '=PASS', '=FAIL'), ', ' ORDER BY signal_no) AS signals
    FROM {{scoring/signal_scores}} GROUP BY ALL
), parts AS (
    SELECT query_id, total_score, eligible, start_time,
           'verified_queries/' || query_id || '_'
               || trim(regexp_replace(lower(coalesce(prompt, '')), '[^a-z0-9]+', '_', 'g'), '_')[:40] || '.sql' AS path,
           regexp_replace(coalesce(query_text, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS sql_text,
           [repeat('=', 60), 'VQR VERIFIED QUERY', repeat('=', 60),
            'query_id   : ' || query_id,
            'score      : ' || total_score || '/100',
            'scored_at  : 2024-12-31T00:00:00+00:00',
            'prompt     : ' || coalesce(prompt, ''),
            'status     : ' || coalesce(execution_status, ''),
            'signals    : ' || signals,
            repeat('=', 60)] AS header
    FROM {{scoring/scored_log}} JOIN verdicts USING (query_id)
)
SELECT *, list_transform(header, lambda line: '-- ' || regexp_replace(line, '[\r\n]+', ' ', 'g')) AS comments,
       array_to_string(comments || ['', sql_text, ''], chr(10)) AS document
FROM parts
