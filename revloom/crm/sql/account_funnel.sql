SELECT count(DISTINCT account_id) AS total_accounts,
       count(DISTINCT account_id) FILTER (lead_id IS NOT NULL) AS accounts_with_leads,
       count(DISTINCT account_id) FILTER (converted_opportunity_id IS NOT NULL) AS converted_to_opp
FROM {{crm/wide_table}}
