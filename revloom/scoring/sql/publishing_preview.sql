SELECT query_id, if(eligible, 'dry_run', 'skipped') AS status, if(eligible, path, NULL) AS path,
       if(eligible, document, NULL) AS document, if(eligible, document[:300] || '...', NULL) AS preview
FROM {{scoring/documents}}
