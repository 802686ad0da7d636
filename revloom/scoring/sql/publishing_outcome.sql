WITH drafts AS (SELECT *, eligible AND query_id <> '' AS published FROM {{scoring/documents}})
SELECT query_id, total_score,
       CASE WHEN NOT eligible THEN 'skipped' WHEN NOT published THEN 'error'
            WHEN path IN (SELECT path FROM drafts WHERE published AND start_time < DATE '2024-10-01') THEN 'updated'
            ELSE 'pushed' END AS status,
       if(published, path, NULL) AS path, if(published, document, NULL) AS document
FROM drafts
