SELECT account.account_id, account_name, account_type, industry, annual_revenue_usd AS annual_revenue,
       account.created_at AS account_created_date,
       lead_id, is_converted AS account_to_lead_conversion, lead_source, lead_type AS opportunity_from_lead_type,
       lead_created_at AS lead_created_date, converted_at AS converted_date,
       deal.opportunity_id, converted_opportunity_id, opportunity_name,
       opportunity_type AS opportunity_from_account_type, stage_name, is_won, close_date, amount AS arr,
       deal.created_at AS opp_created_date,
       contract_id, contract_name, contract_status, start_date AS contract_start_date,
       end_date AS contract_end_date, total_contract_value
FROM {{sources/latest_accounts}} account
LEFT JOIN (FROM {{sources/latest_leads}} WHERE NOT is_deleted) ON converted_account_id = account.account_id
LEFT JOIN (FROM {{sources/latest_opportunities}} WHERE NOT is_deleted) deal ON deal.account_id = account.account_id
LEFT JOIN (FROM {{sources/latest_contracts}} WHERE NOT is_deleted) term ON term.account_id = account.account_id
WHERE NOT account.is_deleted
