SELECT contract_id, arr_month, account_id, account_name, account_type, industry, contract_name, contract_status,
       start_date, end_date, arr_usd, total_contract_value,
       month_no = 0 AS is_new_arr, month_no = term - 1 AS is_churning_arr, months.updated_at
FROM {{warehouse/contract_months}} months
LEFT JOIN {{sources/latest_accounts}} USING (account_id)
