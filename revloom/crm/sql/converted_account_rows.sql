SELECT account_id, account_name, account_to_lead_conversion FROM {{crm/wide_table}} WHERE account_to_lead_conversion
