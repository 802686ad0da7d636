SELECT stage_name, count(*) AS deal_count,
       count(*) FILTER (opportunity_id IN (SELECT converted_opportunity_id FROM leads WHERE NOT leads.is_deleted))
           AS converted_deal_count,
       coalesce(sum(amount), 0) AS open_amount
FROM {{metrics/open_deals}}
GROUP BY stage_name
