SELECT threshold, count(query_id) AS total_queries, count(*) FILTER (total_score >= threshold) AS eligible_queries,
       count(*) FILTER (total_score >= threshold AND NOT execution_success) AS eligible_failed_runs
FROM (SELECT unnest([70, 80, 90, 100]) AS threshold)
LEFT JOIN (SELECT *, unnest([70, 80, 90, 100]) AS threshold FROM {{scoring/query_scores}}) USING (threshold)
GROUP BY threshold
