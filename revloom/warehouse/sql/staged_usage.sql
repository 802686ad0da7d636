SELECT * EXCLUDE (landed_on) FROM {{sources/latest_usage}}
