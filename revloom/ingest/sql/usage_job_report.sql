SELECT record_id, fetched_at, reason, payload FROM {{ingest/judged_usage_records}} WHERE reason IS NOT NULL
