SELECT * EXCLUDE (is_deleted, landed_on, opportunity_type) FROM {{sources/latest_opportunities}}
