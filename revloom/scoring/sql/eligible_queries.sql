SELECT query_id, prompt, query_text, execution_status, total_score FROM {{scoring/scored_log}} WHERE eligible
