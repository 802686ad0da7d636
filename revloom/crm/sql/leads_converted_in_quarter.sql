SELECT lead_id, account_name, converted_date
FROM {{crm/wide_table}}
WHERE account_to_lead_conversion AND date_trunc('quarter', converted_date) = DATE '2024-10-01'
