SELECT opportunity_from_account_type AS account_type, opportunity_status, count(*) AS deal_count,
       coalesce(sum(arr_usd), 0) AS total_amount
FROM {{warehouse/fact_opportunities}}
GROUP BY ALL
