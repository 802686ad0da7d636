SELECT * EXCLUDE (is_deleted, landed_on) FROM {{sources/latest_accounts}}
