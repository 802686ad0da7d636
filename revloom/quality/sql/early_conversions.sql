SELECT lead_id, lead_created_at, converted_at
FROM {{sources/latest_leads}}
WHERE is_converted AND converted_at < lead_created_at
