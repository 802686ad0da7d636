SELECT * FROM {{sources/latest_opportunities}} WHERE NOT is_deleted AND NOT is_won AND NOT is_closed
