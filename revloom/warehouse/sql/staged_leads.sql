SELECT * EXCLUDE (is_deleted, converted_account_id) FROM {{sources/latest_leads}}
