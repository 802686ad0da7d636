SELECT lead_source, opportunity_from_lead_type AS lead_type, count(*) AS deal_count,
       count(*) FILTER (is_won) AS won_count, coalesce(sum(arr_usd) FILTER (is_won), 0) AS won_amount
FROM {{warehouse/fact_opportunities}}
GROUP BY ALL
