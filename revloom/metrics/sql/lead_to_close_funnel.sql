SELECT count(*) AS total_leads, count(*) FILTER (is_converted) AS converted_leads,
       count(opportunity_id) FILTER (is_converted) AS opportunity_leads,
       count(*) FILTER (is_converted AND is_won) AS won_leads,
       converted_leads / nullif(total_leads, 0) AS conversion_rate,
       opportunity_leads / nullif(converted_leads, 0) AS opportunity_rate,
       won_leads / nullif(opportunity_leads, 0) AS win_rate
FROM (FROM {{sources/latest_leads}} WHERE NOT is_deleted)
LEFT JOIN (FROM {{sources/latest_opportunities}} WHERE NOT is_deleted) ON converted_opportunity_id = opportunity_id
