SELECT contract_name, contract_status, total_contract_value
FROM {{crm/wide_table}}
WHERE contract_status = 'Activated' AND total_contract_value > 100000
