SELECT DISTINCT opportunity_id, account_id, account_name, opportunity_name, arr FROM {{crm/wide_table}} WHERE is_won
