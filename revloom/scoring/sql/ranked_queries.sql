WITH failures AS (
    SELECT query_id, string_agg(signal_name, ', ' ORDER BY signal_no) AS fixes
    FROM {{scoring/signal_scores}} WHERE NOT passed AND total_score < 90 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_score DESC, query_id) AS place, query_id, total_score,
       if(eligible, 'YES', 'NO') AS verdict, band, fixes
FROM {{scoring/scored_log}} LEFT JOIN failures USING (query_id)
