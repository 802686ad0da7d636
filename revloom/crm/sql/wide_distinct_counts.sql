SELECT count(*) AS wide_rows, count(DISTINCT account_id) AS total_accounts,
       count(DISTINCT converted_opportunity_id) AS converted_opportunities,
       count(DISTINCT account_id) FILTER (lead_id IS NOT NULL) AS accounts_with_lead,
       count(DISTINCT account_id) FILTER (account_to_lead_conversion) AS accounts_with_converted_lead
FROM {{crm/wide_table}}
